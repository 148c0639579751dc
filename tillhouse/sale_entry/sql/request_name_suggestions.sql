SELECT r.list_name, r.name, r.requests, arg_min(e.name, line_no) AS listed_name, arg_min(id, line_no) AS listed_id
FROM (FROM requested_names ANTI JOIN list_entries USING (list_name, name)) r
JOIN list_entries e ON e.list_name = r.list_name
 AND lower(nfc_normalize(trim(regexp_replace(e.name, '[\s\p{Z}]+', ' ', 'g'))))
   = lower(nfc_normalize(trim(regexp_replace(r.name, '[\s\p{Z}]+', ' ', 'g'))))
GROUP BY r.list_name, r.name, r.requests
