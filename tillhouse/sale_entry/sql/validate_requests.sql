SELECT request_id, customer_name, product_name, quantity, reject_reason IS NULL AS accepted, reject_reason
FROM (SELECT *, CASE WHEN customer_name IS NULL OR product_name IS NULL THEN 'missing_selection'
                     WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
                     WHEN customer_id IS NULL THEN 'unknown_customer'
                     WHEN product_id IS NULL THEN 'unknown_product' END AS reject_reason
      FROM requests)
