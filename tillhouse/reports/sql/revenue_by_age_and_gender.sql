-- Dates written as yyyymmdd differ by 10,000 for each completed year.
SELECT CASE WHEN birth_date <= sale_day
            THEN (strftime(sale_day, '%Y%m%d')::INT - strftime(birth_date,
                '%Y%m%d')::INT) // 100000 * 10 END AS age_band,
       gender, count(*) AS sale_count, count(DISTINCT customer_id) AS buyers, coalesce(sum(amount), 0) AS revenue
FROM sales_mart
WHERE sale_day IS NOT NULL
GROUP BY ALL
