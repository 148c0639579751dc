SELECT sale_month, load_id, count(*) AS new_sales, coalesce(sum(amount), 0) AS new_revenue,
       sum(count(*)) OVER (PARTITION BY sale_month ORDER BY load_id)
           / sum(count(*)) OVER (PARTITION BY sale_month) AS known
FROM dated_sales GROUP BY sale_month, load_id
