WITH records AS (
    SELECT try_cast(o ->> 'product_ID' AS BIGINT) AS product_id, o ->> 'product' AS product, o ->> 'sk u' AS sk_u,
           o ->> 'category' AS category, o ->> 'sub_category' AS sub_category, o ->> 'brand' AS brand,
           try_cast(o ->> 'model_year' AS BIGINT) AS model_year,
           count(*) AS copies, min(load_id) AS first_load_id, max(load_id) AS last_load_id
    FROM answer_objects ANTI JOIN mistyped_answers USING (response_id)
    WHERE endpoint = 'products'
    GROUP BY ALL
)
SELECT *,
       md5(json_merge_patch('{}', to_json(
           struct_pack(brand, category, model_year, product, product_id, sk_u, sub_category)))) AS hash_key
FROM records
