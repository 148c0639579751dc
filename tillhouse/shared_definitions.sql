WITH RECURSIVE
-- Each sale once, with its time if that can be read. Its hash spells the price as the JVM prints a double.
sales AS (
    SELECT sale_id, customer_id, product_id, quantity, price, sale_date,
           min(load_id) AS load_id, max(load_id) AS last_load_id, count(*) AS copies, quantity * price AS amount,
           CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               AND sale_date >= '0001'
                THEN try_cast(sale_date AS TIMESTAMP) END AS sold_at,
           md5('{' || concat_ws(',',
               '"customer_id":' || customer_id,
               '"price":' || CASE WHEN price = 0 THEN '0.0'
                                  WHEN abs(price) >= 1e-3 AND abs(price) < 1e7 THEN price::VARCHAR
                                  ELSE regexp_replace(printf('%.14E', price), '(\.\d+?)0*E\+?(-?)0*', '\1E\2') END,
               '"product_id":' || product_id, '"quantity":' || quantity,
               '"sale_date":' || to_json(sale_date), '"sale_id":' || sale_id) || '}') AS hash_key
    FROM sale_records
    GROUP BY sale_id, customer_id, product_id, quantity, price, sale_date
),
dated_sales AS (
    SELECT *, sold_at::DATE AS sale_day, date_trunc('month', sold_at)::DATE AS sale_month
    FROM sales WHERE sold_at IS NOT NULL
),
baskets AS (
    SELECT DISTINCT customer_id, sale_day, product_id FROM dated_sales
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
-- Every delivered record, cleaned. is_last_copy marks one row for each distinct raw record.
clean_customers AS (
    SELECT * REPLACE (
               upper(lower(region)[1]) || lower(region)[2:] AS region,
               CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001'
                    THEN try_cast(birth_date AS TIMESTAMP) END AS birth_date),
           md5(json_merge_patch('{}', to_json(
               struct_pack(f.birth_date, f.customer, customer_id, email, gender, neighborhood, f.region)))) AS hash_key,
           record_no = max(record_no) OVER (
               PARTITION BY customer_id, f.customer, email, gender, f.birth_date, f.region, neighborhood
           ) AS is_last_copy
    FROM customer_feed f
),
clean_products AS (
    SELECT record_no, load_id, product_id, product, sk_u AS sku, upper(category[1]) || lower(category[2:]) AS category,
           sub_category, brand, model_year,
           md5(json_merge_patch('{}', to_json(
               struct_pack(brand, f.category, model_year, product, product_id, sk_u, sub_category)))) AS hash_key,
           record_no = max(record_no) OVER (
               PARTITION BY product_id, product, sk_u, f.category, sub_category, brand, model_year) AS is_last_copy
    FROM product_feed f
),
-- The current row of each customer, product and stock position.
customers AS (
    SELECT * EXCLUDE (load_id, hash_key, is_last_copy) FROM clean_customers WHERE customer_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_id)
),
products AS (
    SELECT * EXCLUDE (load_id, hash_key, is_last_copy) FROM clean_products WHERE product_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY product_id)
),
stock AS (
    SELECT * FROM stock_feed WHERE sku IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY sku, warehouse_location)
),
-- The three marts.
sales_mart AS (
    SELECT s.*, sold_at::DATE AS sale_day, c.* EXCLUDE (customer_id, record_no), p.* EXCLUDE (product_id, record_no)
    FROM sales s JOIN customers c USING (customer_id) JOIN products p USING (product_id)
),
stock_mart AS (
    SELECT p.sku, product_id, product, category, brand, model_year, amount, current_stock,
           current_stock - amount AS available
    FROM (SELECT min(product_id) AS product_id, sum(quantity)::BIGINT AS amount
          FROM sales JOIN products USING (product_id) GROUP BY sku)
    JOIN products p USING (product_id)
    JOIN (SELECT sku, sum(current_stock)::BIGINT AS current_stock FROM stock GROUP BY sku) USING (sku)
),
unsold_mart AS (
    SELECT record_no, sku, product_id, product, category, brand, model_year
    FROM clean_products ANTI JOIN sale_records USING (product_id) WHERE is_last_copy
),
-- Each request once, with the first match of its two names.
requests AS (
    SELECT r.*, customer_id, product_id, price,
           strftime(timezone('Europe/Berlin', timezone('UTC', requested_at)), '%Y-%m-%d %H:%M:%S') AS shop_time
    FROM (SELECT DISTINCT * FROM sale_requests) r
    LEFT JOIN (SELECT * FROM customer_list WHERE customer_id IS NOT NULL
               QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_name)) USING (customer_name)
    LEFT JOIN (SELECT * FROM price_list WHERE product_id IS NOT NULL
               QUALIFY line_no = min(line_no) OVER (PARTITION BY product_name)) USING (product_name)
),
-- The usable lines of both lookups, and how many requests ask each for a name.
list_entries AS (
    FROM (SELECT 'customer' AS list_name, line_no, customer_id AS id, customer_name AS name FROM customer_list
          UNION ALL SELECT 'product', line_no, product_id, product_name FROM price_list)
    WHERE id IS NOT NULL AND name IS NOT NULL
),
requested_names AS (
    SELECT 'customer' AS list_name, customer_name AS name, count(*) AS requests FROM requests GROUP BY ALL
    UNION ALL SELECT 'product', product_name, count(*) FROM requests GROUP BY ALL
),
-- Each answer of the endpoints with its outcome, the objects of the good ones, and their keys.
answers AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'unreachable'
                   WHEN http_status >= 400 THEN 'http_error'
                   WHEN objects IS NULL THEN 'bad_json'
                   WHEN len(list_filter(objects,
                       lambda o: json_type(o) IS DISTINCT FROM 'OBJECT')) > 0 THEN 'not_records'
                   ELSE 'ok' END AS outcome
    FROM (SELECT *, CASE WHEN json_valid(body) THEN
                        CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
                            ELSE [body::JSON] END END AS objects
          FROM api_responses)
),
answer_objects AS (
    SELECT response_id, endpoint, load_id, unnest(objects) AS o, generate_subscripts(objects, 1) AS place
    FROM answers WHERE outcome = 'ok'
),
answer_fields AS (
    SELECT endpoint, load_id, name, json_type(o, '/' || replace(replace(name, '~', '~0'), '/', '~1')) AS json_kind,
           json_extract_string(o, '/' || replace(replace(name, '~', '~0'), '/', '~1')) AS json_text
    FROM (SELECT *, unnest(list_distinct(json_keys(o))) AS name FROM answer_objects)
),
mistyped_answers AS (
    SELECT DISTINCT response_id
    FROM (SELECT response_id, unnest(CASE endpoint WHEN 'customers' THEN [o -> 'customer_id']
                                                   WHEN 'products' THEN [o -> 'product_ID', o -> 'model_year'] END) AS v
          FROM answer_objects)
    WHERE json_type(v) <> 'NULL' AND (json_type(v) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(v AS BIGINT) IS NULL)
),
-- Each line of the stock export with what is wrong with it, if anything.
export_lines AS (
    SELECT *, CASE WHEN json_type(d, '$._id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN d ->> '_id'
                   WHEN json_type(d, '/_id/$oid') = 'VARCHAR' THEN d ->> '/_id/$oid' END AS object_id,
           CASE WHEN d IS NULL THEN 'bad_json'
                WHEN json_type(d) <> 'OBJECT' THEN 'not_a_document'
                WHEN object_id IS NULL THEN 'bad_id'
                WHEN json_type(d, '$.unit_cost_price') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                  OR json_type(d, '$.current_stock') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR try_cast(d ->> 'current_stock' AS HUGEINT) > 9223372036854775807 THEN 'wrong_type' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(doc_json) THEN doc_json::JSON END AS d FROM stock_export)
),
-- Each number of the text sales table with what is wrong with it, if anything.
text_values AS (
    SELECT row_no, column_name, raw_value, trim(raw_value, ' ') AS t,
           CASE WHEN t = 'NaN' THEN NULL
                WHEN t = '' THEN 'blank'
                WHEN column_name = 'price' THEN
                    CASE WHEN NOT regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
                         WHEN isfinite(try_cast(t AS DOUBLE)) IS NOT TRUE THEN 'overflow' END
                WHEN NOT regexp_full_match(t, '[+-]?\d+(\.\d*)?') THEN 'not_a_number'
                WHEN regexp_matches(t, '\.0*[1-9]') THEN 'fraction'
                WHEN try_cast(split_part(t, '.', 1) AS BIGINT) IS NULL THEN 'overflow' END AS reason
    FROM sale_texts UNPIVOT (raw_value FOR column_name IN (sale_id, customer_id, product_id, quantity, price))
)
