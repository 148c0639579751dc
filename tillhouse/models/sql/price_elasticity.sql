WITH months AS (
    SELECT category, product_id, ln(price) AS x, ln(sum(sum(quantity)) OVER (PARTITION BY product_id, sale_month)) AS y
    FROM dated_sales JOIN products USING (product_id) WHERE quantity > 0 AND price > 0
    GROUP BY category, product_id, sale_month, price
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_month ORDER BY count(*) DESC, price) = 1
), centred AS (
    SELECT category, product_id, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM months WINDOW own AS (PARTITION BY product_id) QUALIFY min(x) OVER own < max(x) OVER own
)
SELECT category, count(DISTINCT product_id) AS products, count(*) AS observations,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred
GROUP BY category
