WITH known AS (
    SELECT s.*,
           (SELECT max(record_no) FROM customer_feed f
               WHERE f.customer_id = s.customer_id AND f.load_id <= s.load_id) AS customer_record_no,
           (SELECT max(record_no) FROM product_feed f
               WHERE f.product_id = s.product_id AND f.load_id <= s.load_id) AS product_record_no
    FROM sales s
)
SELECT sale_id, k.customer_id, k.product_id, quantity, price, sale_date, k.load_id, customer_record_no,
       product_record_no,
       c.region, category
FROM known k
LEFT JOIN clean_customers c ON c.record_no = customer_record_no
LEFT JOIN clean_products p ON p.record_no = product_record_no
