WITH delivered AS (
    SELECT 'customers' AS table_name, load_id, record_no, customer_id::VARCHAR AS entity_id, to_json(f) AS record
    FROM customer_feed f
    UNION ALL SELECT 'products', load_id, record_no, product_id::VARCHAR, to_json(f) FROM product_feed f
    UNION ALL SELECT 'stock', load_id, record_no, object_id, to_json(f) FROM stock_feed f
), steps AS (
    SELECT table_name, load_id AS later, lag(load_id) OVER (PARTITION BY table_name ORDER BY load_id) AS earlier
    FROM (SELECT DISTINCT table_name, load_id FROM delivered) QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT s.table_name, later AS load_id, entity_id,
           arg_max(record, record_no) FILTER (d.load_id = earlier) AS was,
           arg_max(record, record_no) FILTER (d.load_id = later) AS became
    FROM steps s JOIN delivered d ON d.table_name = s.table_name AND d.load_id IN (earlier, later)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
), differences AS (
    SELECT *, list_sort(list_filter(json_keys(became), lambda k: k NOT IN ('record_no', 'load_id')
                                    AND (was ->> k) IS DISTINCT FROM (became ->> k))) AS differing
    FROM compared
)
SELECT table_name, load_id, entity_id,
       CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'edited' END AS change_kind,
       CASE WHEN change_kind = 'edited' THEN array_to_string(differing, ',') END AS changed_columns
FROM differences
WHERE was IS NULL OR became IS NULL OR len(differing) > 0
