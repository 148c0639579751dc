WITH measured AS (
    SELECT customer_id, (max(max(sale_day)) OVER () - max(sale_day))::INT AS recency_days,
           count(DISTINCT sale_day) AS purchase_days, sum(quantity * round(price * 100)::BIGINT)::BIGINT AS spend_cents
    FROM dated_sales WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
          (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS f_score,
          (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM measured
