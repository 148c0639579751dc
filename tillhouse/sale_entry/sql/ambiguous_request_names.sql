SELECT list_name, name, requests, count(DISTINCT id) AS listed_ids, arg_min(id, line_no) AS chosen_id
FROM requested_names JOIN list_entries USING (list_name, name)
GROUP BY list_name, name, requests HAVING listed_ids > 1
