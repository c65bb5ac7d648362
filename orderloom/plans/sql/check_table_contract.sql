SELECT object_key, line_no, order_id, violation FROM classified WHERE violation IS NOT NULL
