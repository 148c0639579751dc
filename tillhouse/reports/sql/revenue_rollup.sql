SELECT (3 - bit_count(grouping(category, sub_category, brand)))::INT AS group_level, category, sub_category, brand,
       count(*) AS sale_count, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM sales_mart
GROUP BY ROLLUP (category, sub_category, brand)
HAVING count(*) > 0
