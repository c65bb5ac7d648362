WITH pos AS (
  SELECT object_key, line_no, count(*) AS copies,
         bool_or(line_no = 1 AND line = 'Order ID,Category,Sub-Category,Quantity,Sales') AS is_header
  FROM feed_lines GROUP BY object_key, line_no
),
per_object AS (
  SELECT object_key, count(*) AS lines, bool_or(copies > 1) AS landed_twice, bool_or(is_header) AS header_ok
  FROM pos GROUP BY object_key
),
outcomes AS (
  SELECT object_key,
         count(*) FILTER (WHERE outcome = 'valid') AS valid,
         count(*) FILTER (WHERE outcome NOT IN ('valid', 'contract_violation')) AS rejected,
         count(*) FILTER (WHERE outcome = 'contract_violation') AS contract_violations
  FROM classified GROUP BY object_key
),
won AS (SELECT object_key, count(*) AS won FROM winners GROUP BY object_key)
SELECT o.object_key, o.producer, o.load_id,
       COALESCE(p.lines, 0) AS lines, COALESCE(p.landed_twice, false) AS landed_twice,
       COALESCE(p.header_ok, false) AS header_ok,
       COALESCE(c.valid, 0) AS valid, COALESCE(c.rejected, 0) AS rejected,
       COALESCE(c.contract_violations, 0) AS contract_violations,
       COALESCE(c.valid, 0) - COALESCE(w.won, 0) AS superseded
FROM feed_objects o
LEFT JOIN per_object p USING (object_key)
LEFT JOIN outcomes c USING (object_key)
LEFT JOIN won w USING (object_key)
