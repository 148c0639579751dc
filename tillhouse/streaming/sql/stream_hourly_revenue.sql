SELECT date_trunc('hour', sold_at) AS hour_start, category, count(*) AS sale_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM dated_sales LEFT JOIN products USING (product_id)
GROUP BY ALL
