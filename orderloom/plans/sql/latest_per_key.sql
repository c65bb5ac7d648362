SELECT order_id, sub_category, object_key, line_no, category, quantity, unit_price, total_amount, order_tier
FROM winners
