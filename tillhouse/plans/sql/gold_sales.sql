SELECT sale_id, customer_id, m.customer, gender, m.region, sku, product_id, product, category, sub_category, brand,
       model_year, quantity, price, amount, sale_date, load_id, hash_key
FROM sales_mart m
