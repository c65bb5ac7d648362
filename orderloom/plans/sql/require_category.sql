SELECT object_key, line_no, category <> '' AS passes FROM classified WHERE parse_error IS NULL
