WITH RECURSIVE marks AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email, nullif(lower(trim(c.customer, ' ')), '') AS name,
           birth_date
    FROM customers c
), links AS (
    SELECT a.customer_id, b.customer_id AS other FROM marks a JOIN marks b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM marks a JOIN marks b USING (name, birth_date)
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM marks
    UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.other
)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY ALL
