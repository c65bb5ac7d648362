SELECT object_key, line_no, unit_price, NOT (unit_price < 0) AS passes FROM classified WHERE parse_error IS NULL
