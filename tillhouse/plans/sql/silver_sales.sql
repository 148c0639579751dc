SELECT row_no,
       try_cast(split_part(trim(COLUMNS('_id$|quantity'), ' '), '.', 1) AS BIGINT),
       try_cast(nullif(trim(price, ' '), 'NaN') AS DOUBLE) AS price, sale_date
FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM sale_texts GROUP BY ALL)
WHERE row_no NOT IN (SELECT row_no FROM text_values WHERE reason IS NOT NULL)
