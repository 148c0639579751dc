SELECT sale_id, warehouse_location, sku, product_id, product, category, brand, model_year, quantity AS amount,
       current_stock, current_stock - quantity AS available
FROM sales JOIN products USING (product_id) JOIN stock USING (sku)
