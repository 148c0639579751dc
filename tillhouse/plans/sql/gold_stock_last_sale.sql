SELECT sku, product_id, product, category, brand, model_year, quantity AS amount, current_stock,
       current_stock - quantity AS available, sale_id
FROM sales JOIN products USING (product_id) JOIN stock USING (sku)
QUALIFY row_number() OVER (
    PARTITION BY sku ORDER BY sale_id DESC NULLS LAST, product_id DESC, quantity DESC NULLS LAST,
    stock.record_no DESC) = 1
