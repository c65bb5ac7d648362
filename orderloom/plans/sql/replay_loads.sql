WITH runs AS (
  SELECT o.object_key, o.modified_at, e.eff, s.started_at
  FROM feed_objects o
  JOIN (
    SELECT l.load_id, CASE WHEN l.stopped_at IS NOT NULL THEN r.load_id ELSE l.load_id END AS eff
    FROM feed_loads l LEFT JOIN feed_loads r ON r.restart_of = l.load_id
  ) e ON e.load_id = o.load_id
  JOIN feed_loads s ON s.load_id = e.eff
),
latest AS (
  SELECT c.*, r.eff, r.started_at
  FROM classified c JOIN runs r USING (object_key)
  WHERE c.outcome = 'valid'
  QUALIFY row_number() OVER (PARTITION BY c.order_id, c.sub_category
                             ORDER BY r.eff DESC, r.modified_at DESC, c.object_key DESC, c.line_no DESC) = 1
)
SELECT s.order_id, s.category, s.sub_category, s.quantity, s.unit_price, s.total_amount, s.order_tier, s.processed_at
FROM stored_orders s ANTI JOIN latest l USING (order_id, sub_category)
UNION ALL
SELECT order_id, category, sub_category, quantity, stored_price, stored_total, order_tier, started_at FROM latest
