WITH records AS (
    SELECT try_cast(o ->> 'customer_id' AS BIGINT) AS customer_id, o ->> 'customer' AS customer, o ->> 'Email' AS email,
           o ->> 'gender' AS gender, o ->> 'birth_date' AS birth_date, o ->> 'region' AS region,
           o ->> 'neighborhood' AS neighborhood, count(*) AS copies, min(load_id) AS first_load_id,
           max(load_id) AS last_load_id
    FROM answer_objects ANTI JOIN mistyped_answers USING (response_id)
    WHERE endpoint = 'customers'
    GROUP BY ALL
)
SELECT *,
       md5(json_merge_patch('{}', to_json(
           struct_pack(birth_date, customer, customer_id, email, gender, neighborhood, region)))) AS hash_key
FROM records
