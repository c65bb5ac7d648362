SELECT object_key, line_no, sub_category <> '' AS passes FROM classified WHERE parse_error IS NULL
