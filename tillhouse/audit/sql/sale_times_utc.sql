-- Berlin is one or two hours ahead of UTC; a local time occurred once for each of the two that leads back to it.
WITH readings AS (
    SELECT *, list_filter([sold_at - INTERVAL 2 HOUR, sold_at - INTERVAL 1 HOUR],
                          lambda utc: timezone('Europe/Berlin', timezone('UTC', utc)) = sold_at) AS instants
    FROM sales
)
SELECT sale_id, customer_id, product_id, quantity, price, sale_date,
       CASE WHEN sold_at IS NULL THEN 'invalid'
           ELSE ['skipped', 'plain', 'ambiguous'][len(instants) + 1] END AS time_kind,
       instants[1] AS sold_at_utc
FROM readings
