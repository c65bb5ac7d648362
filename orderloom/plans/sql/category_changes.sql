SELECT s.order_id, s.sub_category, s.category AS old_category, w.category AS new_category
FROM stored_orders s JOIN winners w ON s.order_id = w.order_id AND s.sub_category = w.sub_category
WHERE s.category <> w.category
