WITH costs AS (
    SELECT sku, timezone('Europe/Berlin', timezone('UTC', try_cast(last_update_timestamp[:19] AS TIMESTAMP))) AS since,
           arg_max(unit_cost_price, record_no) AS unit_cost
    FROM stock_feed
    WHERE unit_cost_price IS NOT NULL AND last_update_timestamp >= '0001'
      AND regexp_full_match(last_update_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
    GROUP BY ALL
)
SELECT sale_id, customer_id, product_id, quantity, price, sale_date, p.sku, unit_cost,
       quantity * (price - unit_cost) AS margin
FROM dated_sales LEFT JOIN products p USING (product_id) ASOF LEFT JOIN costs c ON c.sku = p.sku AND sold_at >= since
