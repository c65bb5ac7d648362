SELECT object_key, line_no, order_id, category, sub_category, quantity, unit_price,
       CAST(0.0 AS DOUBLE) AS total_amount, '' AS order_tier
FROM classified WHERE parse_error IS NULL
