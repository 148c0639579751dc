WITH last_load AS (
    SELECT max(load_id)
    FROM (SELECT load_id FROM sale_records UNION SELECT load_id FROM product_feed UNION SELECT load_id FROM stock_feed)
), old_products AS (
    SELECT * FROM clean_products WHERE load_id < (FROM last_load)
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id)
), old_stock AS (
    SELECT * FROM stock_feed WHERE load_id < (FROM last_load)
    QUALIFY record_no = max(record_no) OVER (PARTITION BY sku, warehouse_location)
), old_mart AS (
    SELECT p.sku, product_id, product, category, brand, model_year, amount, current_stock,
           current_stock - amount AS available
    FROM (SELECT min(product_id) AS product_id, sum(quantity)::BIGINT AS amount
          FROM sales s JOIN old_products USING (product_id) WHERE s.load_id < (FROM last_load) GROUP BY sku)
    JOIN old_products p USING (product_id)
    JOIN (SELECT sku, sum(current_stock)::BIGINT AS current_stock FROM old_stock GROUP BY sku) USING (sku)
)
SELECT n.*, CASE WHEN o.sku IS NULL THEN 'inserted' WHEN o IS DISTINCT FROM n THEN 'updated'
           ELSE 'unchanged' END AS outcome
FROM stock_mart n LEFT JOIN old_mart o ON o.sku = n.sku
UNION ALL
SELECT *, 'kept' FROM old_mart ANTI JOIN stock_mart USING (sku)
