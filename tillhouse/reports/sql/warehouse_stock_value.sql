WITH unsold_skus AS (SELECT sku FROM products EXCEPT SELECT sku FROM products JOIN sale_records USING (product_id))
SELECT warehouse_location, count(*) AS skus, coalesce(sum(current_stock), 0)::BIGINT AS units,
       coalesce(sum(current_stock * unit_cost_price), 0) AS stock_value,
       coalesce(sum(current_stock * unit_cost_price) FILTER (sku IN (FROM unsold_skus)), 0) AS unsold_value,
       count(*) FILTER (current_stock IS NULL OR unit_cost_price IS NULL) AS unvalued_skus
FROM stock
GROUP BY warehouse_location
