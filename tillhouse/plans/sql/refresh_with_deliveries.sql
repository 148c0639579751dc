WITH newest_products AS (
    FROM (
        SELECT [0, record_no] AS arrival, product_id, sku, product, category, brand, model_year FROM products
        UNION ALL
        SELECT [1, load_id, response_id, place], try_cast(o ->> 'product_ID' AS BIGINT), o ->> 'sk u', o ->> 'product',
               upper((o ->> 'category')[1]) || lower((o ->> 'category')[2:]), o ->> 'brand',
               try_cast(o ->> 'model_year' AS BIGINT)
        FROM answer_objects ANTI JOIN mistyped_answers USING (response_id) WHERE endpoint = 'products'
    )
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrival DESC) = 1
), newest_stock AS (
    FROM (
        SELECT [0, record_no] AS arrival, sku, warehouse_location, current_stock FROM stock
        UNION ALL
        SELECT [1, line_no], d ->> 'sku', d ->> 'warehouse_location', try_cast(d ->> 'current_stock' AS BIGINT)
        FROM export_lines WHERE reason IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY sku, warehouse_location ORDER BY arrival DESC) = 1
)
SELECT sku, product_id, product, category, brand, model_year, amount, current_stock, current_stock - amount AS available
FROM (SELECT min(product_id) AS product_id, sum(quantity)::BIGINT AS amount
      FROM sales JOIN newest_products USING (product_id) GROUP BY sku)
JOIN newest_products USING (product_id)
JOIN (SELECT sku, sum(current_stock)::BIGINT AS current_stock FROM newest_stock GROUP BY sku) USING (sku)
