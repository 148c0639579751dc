SELECT request_id,
       (SELECT coalesce(max(sale_id), 0) FROM sale_records) + row_number()
           OVER (ORDER BY requested_at, request_id) AS sale_id,
       customer_id, product_id, quantity, price, shop_time AS sale_date
FROM requests
WHERE quantity >= 1 AND customer_id IS NOT NULL AND product_id IS NOT NULL
