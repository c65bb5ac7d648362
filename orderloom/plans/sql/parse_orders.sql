SELECT object_key, line_no, order_id, category, sub_category, quantity, unit_price,
       CASE WHEN parse_error IS NULL THEN CAST(0.0 AS DOUBLE) END AS total_amount,
       CASE WHEN parse_error IS NULL THEN '' END AS order_tier,
       parse_error
FROM classified
