WITH records AS (
    SELECT object_id, d ->> 'sku' AS sku, d ->> 'warehouse_location' AS warehouse_location,
           try_cast(d ->> 'current_stock' AS BIGINT) AS current_stock,
           try_cast(d ->> 'unit_cost_price' AS DOUBLE) AS unit_cost_price,
           d ->> 'last_update_timestamp' AS last_update_timestamp, count(*) AS copies
    FROM export_lines
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT *,
       md5('{' || concat_ws(',',
           '"current_stock":' || current_stock, '"last_update_timestamp":' || to_json(last_update_timestamp),
           '"object_id":' || to_json(object_id), '"sku":' || to_json(sku),
           '"unit_cost_price":' ||
               CASE WHEN unit_cost_price = 0 THEN '0.0'
                    WHEN abs(unit_cost_price) >= 1e-3 AND abs(unit_cost_price) < 1e7 THEN unit_cost_price::VARCHAR
                    ELSE regexp_replace(printf('%.14E', unit_cost_price), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END,
           '"warehouse_location":' || to_json(warehouse_location)) || '}') AS hash_key
FROM records
