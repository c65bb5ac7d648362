SELECT object_key, line_no, quantity, unit_price, total_amount FROM classified WHERE reject_reason IS NULL
