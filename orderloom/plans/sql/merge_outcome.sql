SELECT COALESCE(s.order_id, w.order_id) AS order_id, COALESCE(s.sub_category, w.sub_category) AS sub_category,
       CASE WHEN s.order_id IS NULL THEN 'inserted'
            WHEN w.order_id IS NULL THEN 'untouched'
            WHEN s.category = w.category AND s.quantity = w.quantity AND s.unit_price = w.stored_price
                 AND s.total_amount = w.stored_total AND s.order_tier = w.order_tier THEN 'same'
            ELSE 'updated' END AS outcome,
       s.category AS old_category, w.category AS new_category,
       s.total_amount AS old_total, w.stored_total AS new_total,
       s.order_tier AS old_tier, w.order_tier AS new_tier
FROM stored_orders s FULL OUTER JOIN winners w ON s.order_id = w.order_id AND s.sub_category = w.sub_category
