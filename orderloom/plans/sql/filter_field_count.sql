SELECT object_key, line_no, CAST(n_fields AS INTEGER) AS n_fields, n_fields = 5 AS has_five
FROM classified WHERE NOT is_blank
