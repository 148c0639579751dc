SELECT row_number() OVER (ORDER BY s.sale_date DESC NULLS FIRST, sale_id DESC NULLS FIRST, customer_id DESC NULLS FIRST,
                                   product_id DESC NULLS FIRST, quantity DESC NULLS FIRST,
                                   price DESC NULLS FIRST) AS row_position,
       sale_id, customer_id, product_id, quantity, price, nullif(sale_date, '') AS sale_date
FROM sales s
