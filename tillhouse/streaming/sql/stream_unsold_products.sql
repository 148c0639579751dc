SELECT product_id, sku, product, category FROM products ANTI JOIN sale_records USING (product_id)
