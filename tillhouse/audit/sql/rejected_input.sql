SELECT source, reason, count(*) AS rejected_rows
FROM (
    SELECT endpoint || '_responses' AS source,
           CASE WHEN response_id IN (FROM mistyped_answers) THEN 'wrong_type' ELSE nullif(outcome, 'ok') END AS reason
    FROM answers WHERE endpoint IN ('customers', 'products')
    UNION ALL SELECT 'stock_lines', reason FROM export_lines
    UNION ALL SELECT 'sales', column_name || ': ' || reason FROM text_values
    WHERE row_no IN (SELECT min(row_no) FROM sale_texts
                     GROUP BY sale_id, customer_id, product_id, quantity, price, sale_date)
    UNION ALL SELECT 'requests', CASE WHEN customer_name IS NULL OR product_name IS NULL THEN 'missing_selection'
                                      WHEN coalesce(quantity, 0) < 1 THEN 'bad_quantity'
                                      WHEN customer_id IS NULL THEN 'unknown_customer'
                                      WHEN product_id IS NULL THEN 'unknown_product' END FROM requests
)
WHERE reason IS NOT NULL GROUP BY source, reason
