WITH activity AS (
    SELECT DISTINCT customer_id, sale_month, min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM dated_sales WHERE customer_id IS NOT NULL
), calendar AS (
    SELECT cohort_month, cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(sale_month) FROM activity)) + 1))::INT
               AS months_later
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL)
)
SELECT c.cohort_month, months_later, cohort_size, count(customer_id) AS active_customers,
       count(customer_id) / cohort_size AS retention
FROM calendar c
LEFT JOIN activity a ON a.cohort_month = c.cohort_month
    AND date_diff('month', a.cohort_month, sale_month) = months_later
GROUP BY c.cohort_month, months_later, cohort_size
