SELECT c.object_key, c.line_no, c.order_id, c.sub_category,
       w.object_key AS winner_object_key, w.line_no AS winner_line_no,
       c.object_key = w.object_key AS same_object
FROM classified c JOIN winners w ON c.order_id = w.order_id AND c.sub_category = w.sub_category
WHERE c.outcome = 'valid' AND (c.object_key <> w.object_key OR c.line_no <> w.line_no)
