SELECT object_key, line_no, fields, CAST(n_fields AS INTEGER) AS n_fields FROM classified WHERE NOT is_blank
