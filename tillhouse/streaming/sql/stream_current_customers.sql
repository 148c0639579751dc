SELECT customer_id, record_no, c.customer, email, gender, birth_date, c.region, neighborhood FROM customers c
