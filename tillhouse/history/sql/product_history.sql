WITH states AS (
    FROM clean_products WHERE product_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id, load_id)
), starts AS (
    FROM states
    QUALIFY (sku, product, category) IS DISTINCT FROM
            lag((sku, product, category)) OVER (PARTITION BY product_id ORDER BY load_id)
)
SELECT product_id, (row_number() OVER w)::INT AS version_no, sku, product, category,
       load_id AS from_load_id, lead(load_id) OVER w AS to_load_id
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY load_id)
