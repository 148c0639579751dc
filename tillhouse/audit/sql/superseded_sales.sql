SELECT sale_id, customer_id, product_id, quantity, price, sale_date, amount, load_id,
       max(load_id) OVER (PARTITION BY sale_id, sale_date) AS edit_load_id
FROM sales WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL
QUALIFY load_id < edit_load_id
