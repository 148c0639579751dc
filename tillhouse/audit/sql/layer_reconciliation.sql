SELECT date_trunc('month', sold_at)::DATE AS sale_month, sum(copies)::BIGINT AS source_rows,
       sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (in_mart) AS mart_sales, count(*) FILTER (NOT in_mart) AS orphans,
       coalesce(sum(amount) FILTER (in_mart), 0) AS mart_revenue,
       coalesce(sum(amount) FILTER (NOT in_mart), 0) AS orphan_revenue
FROM (SELECT s.*, c.record_no IS NOT NULL AND p.record_no IS NOT NULL AS in_mart
      FROM sales s LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id))
GROUP BY ALL
