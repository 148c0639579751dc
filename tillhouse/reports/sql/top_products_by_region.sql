SELECT t.region, sale_month,
       (row_number() OVER (PARTITION BY t.region, sale_month ORDER BY units DESC, product_id))::INT AS place,
       product_id, product, units
FROM (SELECT m.region, date_trunc('month', sale_day)::DATE AS sale_month, product_id, product,
    sum(quantity)::BIGINT AS units
      FROM sales_mart m WHERE sale_day IS NOT NULL GROUP BY ALL) t
WHERE units > 0
QUALIFY place <= 5
