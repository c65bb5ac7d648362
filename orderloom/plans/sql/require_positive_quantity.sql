SELECT object_key, line_no, quantity, quantity > 0 AS passes FROM classified WHERE parse_error IS NULL
