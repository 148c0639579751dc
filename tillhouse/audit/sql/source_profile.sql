WITH delivered AS (
    SELECT 'customer_feed' AS table_name, load_id, to_json(f) AS record FROM customer_feed f
    UNION ALL SELECT 'product_feed', load_id, to_json(f) FROM product_feed f
    UNION ALL SELECT 'stock_feed', load_id, to_json(f) FROM stock_feed f
    UNION ALL SELECT 'sale_records', load_id, to_json(f) FROM sale_records f
), cells AS (
    SELECT table_name, load_id, column_name, record ->> column_name AS cell,
           column_name NOT IN ('sale_id', 'customer_id', 'product_id', 'quantity', 'price', 'model_year',
                               'current_stock', 'unit_cost_price') AS is_text
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM delivered)
    WHERE column_name NOT IN ('record_no', 'load_id')
)
SELECT table_name, load_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM cells
GROUP BY table_name, load_id, column_name, is_text
