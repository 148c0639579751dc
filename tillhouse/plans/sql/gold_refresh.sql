SELECT p.product_id, p.sku, coalesce(sold.sales, 0) AS mart_sales, revenue, available,
       EXISTS (FROM unsold_mart u WHERE u.product_id = p.product_id) AS unsold
FROM products p
LEFT JOIN (SELECT product_id, count(*) AS sales, sum(amount) AS revenue FROM sales_mart GROUP BY ALL) sold
    USING (product_id)
LEFT JOIN stock_mart USING (sku)
