SELECT sale_id, customer_id, product_id, quantity, price, sale_date, median_price,
       CASE WHEN price > 3 * median_price THEN 'high' WHEN 3 * price < median_price THEN 'low' END AS direction
FROM sales JOIN (SELECT product_id, quantile_disc(price, 0.5) AS median_price FROM sales GROUP BY ALL)
    USING (product_id)
WHERE direction IS NOT NULL
