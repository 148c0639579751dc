WITH days AS (
    SELECT product_id, sale_day, price FROM dated_sales WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, sale_day, price
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_day ORDER BY count(*) DESC, price) = 1
), periods AS (
    SELECT product_id, min(sale_day) AS first_day, max(sale_day) AS last_day, count(*) AS selling_days, price
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_day)
                    - row_number() OVER (PARTITION BY product_id, price ORDER BY sale_day) AS run FROM days)
    GROUP BY product_id, price, run
)
SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY first_day) AS previous_price FROM periods
