SELECT sale_id, s.customer_id, s.product_id, quantity, price, sale_date, amount, load_id,
       CASE WHEN s.customer_id IS NULL THEN 'missing' WHEN c.record_no IS NULL THEN 'unknown'
           ELSE 'ok' END AS customer_state,
       CASE WHEN s.product_id IS NULL THEN 'missing' WHEN p.record_no IS NULL THEN 'unknown'
           ELSE 'ok' END AS product_state
FROM sales s LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
WHERE c.record_no IS NULL OR p.record_no IS NULL
