WITH levels AS (
    SELECT sku, warehouse_location, load_id, arg_max(current_stock, record_no) AS level
    FROM stock_feed WHERE sku IS NOT NULL AND current_stock IS NOT NULL GROUP BY ALL
)
SELECT warehouse_location, load_id, count(*) AS positions,
       coalesce(sum(level - was) FILTER (level > was), 0)::BIGINT AS units_in,
       coalesce(sum(was - level) FILTER (level < was), 0)::BIGINT AS units_out,
       count(*) FILTER (was > 0 AND level <= 0) AS ran_out
FROM (SELECT *, lag(level) OVER (PARTITION BY sku, warehouse_location ORDER BY load_id) AS was FROM levels)
GROUP BY ALL
