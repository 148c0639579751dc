WITH names AS (
    SELECT endpoint, name AS raw_name,
           lower(regexp_replace(regexp_replace(trim(name, ' '), '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                                '[^A-Za-z0-9]+', '_', 'g')) AS column_name,
           count(*) AS record_count
    FROM answer_fields GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY endpoint, column_name) > 1 AS collides FROM names
