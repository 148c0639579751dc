WITH listed AS (
    SELECT customer_id, max(load_id) < (SELECT max(load_id) FROM customer_feed) AS erased,
           count(*) FILTER (is_last_copy) AS records
    FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
), bought AS (
    SELECT customer_id, count(*) AS all_sales, count(coalesce(customer, gender, region)) AS named_sales,
           sum(amount) AS revenue
    FROM sales_mart GROUP BY customer_id
)
SELECT customer_id, erased, if(erased, 0, records) AS raw_records, raw_records AS clean_records,
       coalesce(all_sales, 0) AS mart_sales, if(erased, 0, coalesce(named_sales, 0)) AS personal_sales, revenue
FROM listed LEFT JOIN bought USING (customer_id)
