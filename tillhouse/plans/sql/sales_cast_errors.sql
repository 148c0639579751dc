SELECT row_no, column_name, raw_value, reason FROM text_values WHERE reason IS NOT NULL
