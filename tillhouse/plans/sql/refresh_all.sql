WITH stored AS (
    SELECT 'customers' AS table_name, count(*) AS row_count, NULL::BIGINT AS units FROM clean_customers
    WHERE is_last_copy
    UNION ALL SELECT 'products', count(*), NULL FROM clean_products WHERE is_last_copy
    UNION ALL SELECT 'stock', count(*), sum(current_stock)::BIGINT
              FROM (SELECT DISTINCT * EXCLUDE (record_no, load_id) FROM stock_feed)
    UNION ALL SELECT 'sales', count(*), sum(quantity)::BIGINT FROM sales
)
SELECT unnest(['bronze', 'silver']) AS layer, * FROM stored
UNION ALL SELECT 'gold', 'sales', count(*), sum(quantity)::BIGINT FROM sales_mart
UNION ALL SELECT 'gold', 'stock', count(*), sum(available)::BIGINT FROM stock_mart
UNION ALL SELECT 'gold', 'unsold_products', count(*), NULL FROM unsold_mart
