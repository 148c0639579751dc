WITH marked AS (
    SELECT *, requested_at > lag(requested_at)
               OVER (PARTITION BY customer_name ORDER BY requested_at) + INTERVAL 30 MINUTE AS starts
    FROM requests WHERE customer_name IS NOT NULL
)
SELECT customer_name, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_name ORDER BY requested_at) AS visit FROM marked)
GROUP BY customer_name, visit
