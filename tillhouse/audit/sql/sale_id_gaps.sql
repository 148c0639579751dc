SELECT id_before + 1 AS first_missing, sale_id - 1 AS last_missing, sale_id - id_before - 1 AS missing_ids
FROM (SELECT sale_id, lag(sale_id) OVER (ORDER BY sale_id) AS id_before FROM sale_records WHERE sale_id IS NOT NULL)
WHERE sale_id - id_before > 1
