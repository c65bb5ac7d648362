SELECT object_key, line_no, f5, p AS unit_price, p IS NOT NULL AS parsed
FROM classified WHERE NOT is_blank AND n_fields = 5
