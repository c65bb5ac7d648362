WITH runs AS (
  SELECT o.object_key, o.modified_at, e.eff, s.started_at
  FROM feed_objects o
  JOIN (
    SELECT l.load_id, CASE WHEN l.stopped_at IS NOT NULL THEN r.load_id ELSE l.load_id END AS eff
    FROM feed_loads l LEFT JOIN feed_loads r ON r.restart_of = l.load_id
  ) e ON e.load_id = o.load_id
  JOIN feed_loads s ON s.load_id = e.eff
),
states AS (
  SELECT order_id, sub_category, category, quantity, stored_price AS unit_price, stored_total AS total_amount, order_tier, r.eff AS load_id, started_at AS since
  FROM classified c JOIN runs r USING (object_key)
  WHERE c.outcome = 'valid'
  QUALIFY row_number() OVER (PARTITION BY r.eff, order_id, sub_category ORDER BY r.modified_at DESC, object_key DESC, line_no DESC) = 1
  UNION ALL
  SELECT DISTINCT order_id, sub_category, category, quantity, unit_price, total_amount, order_tier, NULL, processed_at FROM stored_orders
),
changes AS (
  SELECT *, lag(order_tier) OVER w IS NULL OR (category, quantity, unit_price, total_amount, order_tier)
         IS DISTINCT FROM (lag(category) OVER w, lag(quantity) OVER w, lag(unit_price) OVER w, lag(total_amount) OVER w, lag(order_tier) OVER w) AS new
  FROM states WINDOW w AS (PARTITION BY order_id, sub_category ORDER BY load_id NULLS FIRST)
)
SELECT order_id, sub_category, CAST(row_number() OVER w AS INTEGER) AS version, category, quantity, unit_price, total_amount, order_tier,
       load_id, since AS valid_from, lead(since) OVER w AS valid_to
FROM changes WHERE new WINDOW w AS (PARTITION BY order_id, sub_category ORDER BY load_id NULLS FIRST)
