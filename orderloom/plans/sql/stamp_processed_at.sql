SELECT order_id, sub_category, processed_at FROM loaded
