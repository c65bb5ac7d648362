-- The last valid line of each (order_id, sub_category) in arrival order:
-- object time, then object key, then line number.
SELECT c.*, o.modified_at
FROM classified c JOIN feed_objects o USING (object_key)
WHERE c.outcome = 'valid'
QUALIFY row_number() OVER (
  PARTITION BY c.order_id, c.sub_category
  ORDER BY o.modified_at DESC, c.object_key DESC, c.line_no DESC) = 1
