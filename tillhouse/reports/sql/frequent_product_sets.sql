WITH RECURSIVE occurrences(customer_id, sale_day, ids) AS (
    SELECT customer_id, sale_day, [product_id] FROM baskets
    UNION ALL
    SELECT customer_id, sale_day, list_append(ids, product_id)
    FROM occurrences JOIN baskets USING (customer_id, sale_day)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 10
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
FROM occurrences
WHERE len(ids) > 1
GROUP BY ids
