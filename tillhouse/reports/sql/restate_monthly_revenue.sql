SELECT product_id, sale_month, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS revenue,
       count(*) FILTER (load_id = (SELECT max(load_id) FROM sale_records)) AS added_sales
FROM dated_sales
WHERE product_id IS NOT NULL
GROUP BY product_id, sale_month
