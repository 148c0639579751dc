SELECT record_no, hash_key, min(record_no) OVER same AS first_record_no, count(*) OVER same AS copies
FROM customer_feed f JOIN (SELECT record_no, hash_key FROM clean_customers) USING (record_no)
WINDOW same AS (PARTITION BY customer_id, f.customer, email, gender, birth_date, f.region, neighborhood)
