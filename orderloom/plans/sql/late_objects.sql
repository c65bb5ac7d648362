WITH later AS (
  SELECT o.object_key, o.modified_at, o.load_id,
         min(l.load_id) AS earliest_load_id,
         count(*) FILTER (WHERE l.load_id < o.load_id) AS loads_missed
  FROM feed_objects o JOIN feed_loads l ON l.started_at > o.modified_at
  WHERE o.load_id IS NOT NULL
  GROUP BY o.object_key, o.modified_at, o.load_id
)
SELECT * FROM later WHERE loads_missed > 0
