SELECT * EXCLUDE (is_last_copy) FROM clean_customers WHERE is_last_copy
