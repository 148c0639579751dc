WITH levels AS (
    FROM stock_feed WHERE sku IS NOT NULL AND current_stock IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY sku, warehouse_location, load_id)
), carried AS (
    SELECT l.sku, at_load AS load_id, arg_max(current_stock, l.load_id) AS held
    FROM levels l JOIN (SELECT DISTINCT sku, load_id AS at_load FROM levels) a ON a.sku = l.sku AND l.load_id <= at_load
    GROUP BY l.sku, at_load, warehouse_location
), counts AS (
    SELECT sku, load_id, (sum(held) - lag(sum(held)) OVER by_load)::BIGINT AS stock_change,
           lag(load_id) OVER by_load AS since
    FROM carried GROUP BY sku, load_id WINDOW by_load AS (PARTITION BY sku ORDER BY load_id)
)
SELECT c.sku, c.load_id, stock_change, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       stock_change + units_sold AS unexplained_units
FROM counts c
LEFT JOIN (FROM sales JOIN products USING (product_id)) s
  ON s.sku = c.sku AND s.load_id > since AND s.load_id <= c.load_id
WHERE stock_change IS NOT NULL GROUP BY c.sku, c.load_id, stock_change
