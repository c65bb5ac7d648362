SELECT object_key, line_no, f4, q AS quantity FROM classified WHERE NOT is_blank AND n_fields = 5
