-- Without sale_id, which depends on the batch that a request arrives in.
SELECT request_id, customer_id, product_id, quantity, price, shop_time AS sale_date
FROM requests
WHERE quantity >= 1 AND customer_id IS NOT NULL AND product_id IS NOT NULL
