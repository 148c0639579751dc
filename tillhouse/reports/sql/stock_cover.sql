WITH recent AS (
    SELECT sku, sum(quantity)::BIGINT AS units FROM dated_sales JOIN products USING (product_id)
    WHERE quantity > 0 AND sale_day > (SELECT max(sale_day) FROM dated_sales) - 28 GROUP BY sku
)
SELECT sku, available, coalesce(units, 0) AS recent_units,
       CASE WHEN available <= 0 THEN 0 ELSE 28 * available / units END AS days_of_cover,
       greatest(coalesce(units, 0) - available, 0) AS reorder_units
FROM stock_mart LEFT JOIN recent USING (sku)
WHERE available IS NOT NULL
