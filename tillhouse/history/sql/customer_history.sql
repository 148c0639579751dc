WITH states AS (
    SELECT customer_id, load_id, email, c.region, neighborhood FROM clean_customers c WHERE customer_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_id, load_id)
), starts AS (
    SELECT * FROM states s
    QUALIFY json_array(email, s.region, neighborhood)
            IS DISTINCT FROM lag(json_array(email, s.region, neighborhood))
                OVER (PARTITION BY customer_id ORDER BY load_id)
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version_no, email, s.region, neighborhood,
       load_id AS from_load_id, lead(load_id) OVER in_order AS to_load_id
FROM starts s
WINDOW in_order AS (PARTITION BY customer_id ORDER BY load_id)
