WITH last_load AS (
    SELECT max(load_id) FROM (SELECT load_id FROM sale_records UNION SELECT load_id FROM customer_feed
                              UNION SELECT load_id FROM product_feed UNION SELECT load_id FROM stock_feed)
), old_customers AS (
    SELECT * FROM clean_customers WHERE load_id < (FROM last_load)
    QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_id)
), old_products AS (
    SELECT * FROM clean_products WHERE load_id < (FROM last_load)
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id)
)
SELECT sale_id, customer_id, product_id, quantity, price, sale_date, m.region, m.sku, m.category,
       CASE WHEN m.load_id = (FROM last_load) THEN 'new_sale'
            WHEN c.record_no IS NULL OR p.record_no IS NULL THEN 'late_match'
            ELSE 'updated' END AS change_kind
FROM sales_mart m LEFT JOIN old_customers c USING (customer_id) LEFT JOIN old_products p USING (product_id)
WHERE m.load_id = (FROM last_load) OR c.record_no IS NULL OR p.record_no IS NULL
   OR (m.customer, m.gender, m.region, m.sku, m.product, m.category, m.sub_category, m.brand, m.model_year)
      IS DISTINCT FROM (c.customer, c.gender, c.region, p.sku, p.product, p.category, p.sub_category, p.brand,
          p.model_year)
