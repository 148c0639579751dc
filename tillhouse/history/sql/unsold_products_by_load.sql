SELECT l.load_id, product_id, arg_max_null(sk_u, record_no) AS sku, min(f.load_id) AS listed_load_id
FROM (SELECT load_id FROM product_feed UNION SELECT load_id FROM sale_records) l
JOIN product_feed f ON f.load_id <= l.load_id
WHERE product_id IS NOT NULL
    AND NOT EXISTS (FROM sale_records s WHERE s.product_id = f.product_id AND s.load_id <= l.load_id)
GROUP BY ALL
