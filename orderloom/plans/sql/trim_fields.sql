SELECT object_key, line_no, f1, f2, f3, f4, f5 FROM classified WHERE NOT is_blank AND n_fields = 5
