SELECT * EXCLUDE (is_last_copy) FROM clean_products WHERE is_last_copy
