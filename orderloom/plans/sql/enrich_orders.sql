SELECT object_key, line_no, order_id, category, sub_category, quantity, unit_price, total_amount, order_tier
FROM classified WHERE reject_reason IS NULL
