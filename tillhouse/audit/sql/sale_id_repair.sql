WITH placed AS (
    SELECT *, row_number()
               OVER (ORDER BY sale_id, load_id, sale_date, customer_id, product_id, quantity, price) AS place FROM sales
), losers AS (
    SELECT * FROM placed QUALIFY sale_id IS NULL OR place > min(place) OVER (PARTITION BY sale_id)
)
SELECT (SELECT coalesce(max(sale_id), 0) FROM sales) + row_number() OVER (ORDER BY place) AS new_sale_id,
       sale_id, customer_id, product_id, quantity, price, sale_date, load_id
FROM losers
