WITH kinds AS (
    SELECT endpoint, load_id, name,
           CASE WHEN json_kind IN ('BIGINT', 'UBIGINT') AND try_cast(json_text AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN json_kind = 'VARCHAR' THEN 'string'
                WHEN json_kind = 'BOOLEAN' THEN 'boolean'
                WHEN json_kind IN ('OBJECT', 'ARRAY') THEN 'nested'
                ELSE 'double' END AS kind
    FROM answer_fields WHERE json_kind <> 'NULL'
)
SELECT l.endpoint, l.load_id, name AS field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'conflict' END AS data_type,
       min(k.load_id) = l.load_id AS is_new, count(*) FILTER (k.load_id = l.load_id) AS filled
FROM (SELECT DISTINCT endpoint, load_id FROM answers WHERE outcome = 'ok') l
JOIN kinds k ON k.endpoint = l.endpoint AND k.load_id <= l.load_id
GROUP BY l.endpoint, l.load_id, name
