SELECT object_key, line_no, line, is_blank FROM classified
