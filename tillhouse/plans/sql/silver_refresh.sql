SELECT 'customers' AS table_name, count(*) AS rows_stored,
       count(*) FILTER (c.region <> f.region OR (c.birth_date IS NULL AND f.birth_date IS NOT NULL)) AS rows_changed,
       count(DISTINCT (c.customer_id, c.customer, c.email, c.gender, c.birth_date, c.region,
           c.neighborhood)) AS rows_distinct
FROM clean_customers c JOIN customer_feed f USING (record_no) WHERE is_last_copy
UNION ALL
SELECT 'products', count(*), count(*) FILTER (p.category <> f.category),
       count(DISTINCT (p.product_id, p.product, p.sku, p.category, p.sub_category, p.brand, p.model_year))
FROM clean_products p JOIN product_feed f USING (record_no) WHERE is_last_copy
UNION ALL
SELECT 'stock', count(*), 0,
       count(DISTINCT (sku, warehouse_location, current_stock, unit_cost_price, last_update_timestamp))
FROM (SELECT DISTINCT * EXCLUDE (record_no, load_id) FROM stock_feed)
UNION ALL
SELECT 'sales', count(*), 0, count(*) FROM sales
