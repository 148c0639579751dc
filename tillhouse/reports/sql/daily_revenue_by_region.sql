WITH daily AS (
    SELECT m.region, sale_day, count(*) AS sale_count, sum(amount) AS revenue FROM sales_mart m
    WHERE sale_day IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT r.region, unnest((SELECT generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)
               FROM daily))::DATE AS sale_day
    FROM (SELECT DISTINCT d.region FROM daily d) r
)
SELECT c.region, c.sale_day, coalesce(sale_count, 0) AS sale_count, coalesce(d.revenue, 0) AS revenue,
       sum(coalesce(d.revenue, 0)) OVER (PARTITION BY c.region ORDER BY c.sale_day ROWS 6 PRECEDING) AS revenue_7d
FROM calendar c LEFT JOIN daily d ON d.region IS NOT DISTINCT FROM c.region AND d.sale_day = c.sale_day
