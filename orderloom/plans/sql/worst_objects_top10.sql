WITH per_object AS (
  SELECT object_key,
         count(*) FILTER (WHERE outcome NOT IN ('valid', 'contract_violation')) AS rejected,
         count(*) AS lines
  FROM classified GROUP BY object_key
)
SELECT CAST(row_number() OVER (ORDER BY rejected DESC, object_key) AS INTEGER) AS rank,
       p.object_key, o.producer, rejected, lines, rejected / lines AS reject_share
FROM per_object p LEFT JOIN feed_objects o USING (object_key)
WHERE rejected > 0
QUALIFY rank <= 10
