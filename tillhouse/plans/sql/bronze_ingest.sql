WITH delivered AS (
    SELECT 'customers' AS table_name, load_id,
           json_array(customer_id, f.customer, email, gender, birth_date, f.region, neighborhood) AS record
           FROM customer_feed f
    UNION ALL SELECT 'products', load_id,
           json_array(product_id, product, sk_u, category, sub_category, brand, model_year) FROM product_feed
    UNION ALL SELECT 'stock', load_id,
           json_array(object_id, sku, warehouse_location, current_stock, unit_cost_price, last_update_timestamp)
           FROM stock_feed
    UNION ALL SELECT 'sales', load_id,
           json_array(sale_id, customer_id, product_id, quantity, price, sale_date) FROM sale_records
), per_load AS (
    SELECT table_name, load_id, count(*) AS rows_read,
           count(DISTINCT record) FILTER (load_id = first_load_id) AS rows_new
    FROM (SELECT *, min(load_id) OVER (PARTITION BY table_name, record) AS first_load_id FROM delivered)
    GROUP BY ALL
)
SELECT *, (sum(rows_new) OVER (PARTITION BY table_name ORDER BY load_id))::BIGINT AS rows_stored FROM per_load
