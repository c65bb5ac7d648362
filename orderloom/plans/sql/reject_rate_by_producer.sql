WITH counts AS (
  SELECT o.producer, c.outcome, count(*) AS lines
  FROM classified c JOIN feed_objects o USING (object_key)
  GROUP BY o.producer, c.outcome
)
SELECT producer, outcome, lines, lines / sum(lines) OVER (PARTITION BY producer) AS share FROM counts
