SELECT request_id, product_id, quantity,
       round(price::VARCHAR::DECIMAL(28, 12), 2)::DECIMAL(38, 2)::VARCHAR AS unit_price,
       round(price::VARCHAR::DECIMAL(28, 12) * quantity, 2)::DECIMAL(38, 2)::VARCHAR AS total_value,
       shop_time AS quoted_at
FROM requests
WHERE quantity >= 1 AND product_id IS NOT NULL
