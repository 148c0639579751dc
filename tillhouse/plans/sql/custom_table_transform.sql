WITH emails AS (
    SELECT record_no, customer_id, lower(trim(email, ' ')) AS email, load_id FROM customer_feed
    WHERE customer_id IS NOT NULL
)
SELECT 'append' AS write_mode, * EXCLUDE (load_id) FROM emails
UNION ALL
SELECT 'replace', * EXCLUDE (load_id) FROM emails WHERE load_id = (SELECT max(load_id) FROM customer_feed)
UNION ALL
SELECT 'merge', * EXCLUDE (load_id) FROM emails
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_id DESC, record_no DESC) = 1
