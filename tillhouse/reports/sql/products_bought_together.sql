WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.holding AS confidence_ab, count(*) / b.holding AS confidence_ba,
       count(*) / a.holding / (b.holding / (SELECT count(DISTINCT (customer_id, sale_day)) FROM held)) AS lift
FROM held a JOIN held b USING (customer_id, sale_day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 5
