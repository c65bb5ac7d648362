SELECT object_key, line_no, order_id <> '' AS passes FROM classified WHERE parse_error IS NULL
