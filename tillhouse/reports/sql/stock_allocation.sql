-- list_reduce needs one type for the state and a sale: n is the stock left in one and the quantity in the other.
WITH queues AS (
    SELECT sku, list({'n': quantity, 'refused': 0::BIGINT, 'since': sale_date} ORDER BY sale_date, sale_id,
               quantity) AS queue
    FROM dated_sales JOIN products USING (product_id) WHERE quantity > 0 GROUP BY sku
), walked AS (
    SELECT sku, opening_stock, len(queue) AS queued,
           list_reduce(list_prepend({'n': opening_stock, 'refused': 0::BIGINT, 'since': NULL::VARCHAR}, queue),
                       lambda state, sale: CASE WHEN sale.n <= state.n
                           THEN {'n': state.n - sale.n, 'refused': state.refused, 'since': state.since}
                           ELSE {'n': state.n, 'refused': state.refused + 1,
                               'since': coalesce(state.since, sale.since)} END) AS result
    FROM queues JOIN (SELECT sku, coalesce(sum(current_stock), 0)::BIGINT AS opening_stock FROM stock GROUP BY sku)
        USING (sku)
)
SELECT sku, opening_stock, queued - result.refused AS filled_sales, result.refused AS refused_sales,
       result.n AS closing_stock, result.since AS first_refused_at
FROM walked
