WITH price_lines AS (
    SELECT * FROM price_list WHERE product_id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
)
SELECT 'not_priced' AS issue, product_id::VARCHAR AS subject FROM products LEFT JOIN price_lines USING (product_id)
WHERE price IS NULL
UNION SELECT 'not_in_catalog', product_id::VARCHAR FROM price_lines ANTI JOIN products USING (product_id)
UNION SELECT 'name_differs', product_id::VARCHAR FROM products JOIN price_lines USING (product_id)
      WHERE product IS DISTINCT FROM product_name
UNION SELECT 'no_stock', product_id::VARCHAR FROM products ANTI JOIN stock_feed USING (sku)
UNION SELECT 'stock_without_product', sku FROM stock_feed ANTI JOIN products USING (sku) WHERE sku IS NOT NULL
UNION SELECT 'shared_sku', sku FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
