SELECT request_id, sku, quantity,
       (held - coalesce(amount, 0)
             - sum(quantity) OVER (PARTITION BY sku ORDER BY requested_at, request_id))::BIGINT AS left_after,
       left_after < 0 AS oversells,
       CASE WHEN sku IS NULL THEN 'unknown_sku' WHEN positions IS NULL THEN 'unstocked'
            WHEN held IS NULL THEN 'unknown_count' ELSE 'counted' END AS stock_state
FROM requests
LEFT JOIN products USING (product_id)
LEFT JOIN (SELECT sku, sum(current_stock) AS held, count(*) AS positions FROM stock GROUP BY sku) USING (sku)
LEFT JOIN (SELECT sku, amount FROM stock_mart) USING (sku)
WHERE quantity >= 1 AND customer_id IS NOT NULL AND product_id IS NOT NULL
