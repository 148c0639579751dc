SELECT sale_id, customer_id, product_id, quantity, price, sale_date, hash_key FROM sales
