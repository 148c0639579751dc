WITH ranked AS (
    SELECT *, row_number() OVER best_first AS place, (sum(revenue_cents) OVER best_first)::BIGINT AS cumulative_cents
    FROM (SELECT product_id, sum(quantity * round(price * 100)::BIGINT)::BIGINT AS revenue_cents
          FROM sales WHERE product_id IS NOT NULL AND quantity > 0 AND price > 0 GROUP BY ALL)
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT *, CASE WHEN (cumulative_cents - revenue_cents)::HUGEINT * 100 < sum(revenue_cents) OVER () * 80 THEN 'A'
               WHEN (cumulative_cents - revenue_cents)::HUGEINT * 100 < sum(revenue_cents) OVER () * 95 THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
