WITH runs AS (
  SELECT o.object_key, e.eff
  FROM feed_objects o
  JOIN (
    SELECT l.load_id, CASE WHEN l.stopped_at IS NOT NULL THEN r.load_id ELSE l.load_id END AS eff
    FROM feed_loads l LEFT JOIN feed_loads r ON r.restart_of = l.load_id
  ) e ON e.load_id = o.load_id
  WHERE e.eff IS NOT NULL
),
obj AS (SELECT eff, count(*) AS objects FROM runs GROUP BY eff),
lin AS (
  SELECT r.eff, count(*) AS lines,
         count(*) FILTER (WHERE outcome = 'valid') AS valid,
         count(*) FILTER (WHERE outcome NOT IN ('valid', 'contract_violation')) AS rejected,
         count(*) FILTER (WHERE outcome = 'contract_violation') AS contract_violations
  FROM classified c JOIN runs r USING (object_key) GROUP BY r.eff
),
written AS (
  SELECT DISTINCT r.eff, c.order_id, c.sub_category
  FROM classified c JOIN runs r USING (object_key) WHERE c.outcome = 'valid'
),
keys AS (SELECT eff, count(*) AS keys_written FROM written GROUP BY eff),
first_writer AS (
  SELECT order_id, sub_category, min(eff) AS eff
  FROM written w
  WHERE NOT EXISTS (SELECT 1 FROM stored_orders s WHERE s.order_id = w.order_id AND s.sub_category = w.sub_category)
  GROUP BY order_id, sub_category
),
new_keys AS (SELECT eff, count(*) AS keys_new FROM first_writer GROUP BY eff)
SELECT l.load_id, l.trigger,
       COALESCE(obj.objects, 0) AS objects, COALESCE(lin.lines, 0) AS lines, COALESCE(lin.valid, 0) AS valid,
       COALESCE(lin.rejected, 0) AS rejected, COALESCE(lin.contract_violations, 0) AS contract_violations,
       COALESCE(keys.keys_written, 0) AS keys_written, COALESCE(new_keys.keys_new, 0) AS keys_new
FROM feed_loads l
LEFT JOIN obj ON obj.eff = l.load_id
LEFT JOIN lin ON lin.eff = l.load_id
LEFT JOIN keys ON keys.eff = l.load_id
LEFT JOIN new_keys ON new_keys.eff = l.load_id
