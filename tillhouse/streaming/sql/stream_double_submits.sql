SELECT request_id, lag(request_id) OVER same AS previous_request_id,
       date_diff('microsecond', lag(requested_at) OVER same, requested_at) AS gap_micros
FROM requests
WHERE customer_name IS NOT NULL AND product_name IS NOT NULL AND quantity IS NOT NULL
WINDOW same AS (PARTITION BY customer_name, product_name, quantity ORDER BY requested_at, request_id)
QUALIFY gap_micros <= 10000000
