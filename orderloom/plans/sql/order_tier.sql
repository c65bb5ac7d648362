SELECT object_key, line_no, total_amount, order_tier FROM classified WHERE reject_reason IS NULL
