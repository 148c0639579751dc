SELECT * EXCLUDE (object_id),
       md5('{' || concat_ws(',',
           '"current_stock":' || current_stock, '"last_update_timestamp":' || to_json(last_update_timestamp),
           '"object_id":' || to_json(object_id), '"sku":' || to_json(sku),
           '"unit_cost_price":' ||
               CASE WHEN unit_cost_price = 0 THEN '0.0'
                    WHEN abs(unit_cost_price) >= 1e-3 AND abs(unit_cost_price) < 1e7 THEN unit_cost_price::VARCHAR
                    ELSE regexp_replace(printf('%.14E', unit_cost_price), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END,
           '"warehouse_location":' || to_json(warehouse_location)) || '}') AS hash_key
FROM stock_feed
QUALIFY record_no = max(record_no) OVER (
    PARTITION BY object_id, sku, warehouse_location, current_stock, unit_cost_price, last_update_timestamp)
