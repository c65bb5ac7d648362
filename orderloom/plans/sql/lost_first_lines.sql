WITH first_lines AS (
  SELECT DISTINCT object_key, line
  FROM feed_lines
  WHERE line_no = 1 AND line <> 'Order ID,Category,Sub-Category,Quantity,Sales'
),
fields AS (
  SELECT object_key, line,
         trim(line, (SELECT w FROM ws)) = '' AS is_blank,
         string_split(line, ',') AS parts
  FROM first_lines
),
checked AS (
  SELECT object_key, line, is_blank, len(parts) AS n,
         trim(parts[1], (SELECT w FROM ws)) AS f1, trim(parts[2], (SELECT w FROM ws)) AS f2,
         trim(parts[3], (SELECT w FROM ws)) AS f3, trim(parts[4], (SELECT w FROM ws)) AS f4,
         trim(parts[5], (SELECT w FROM ws)) AS f5
  FROM fields
)
SELECT object_key, line AS first_line,
       NOT is_blank AND n = 5
       AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS INTEGER) IS NOT NULL
       AND regexp_full_match(f5, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
       AND TRY_CAST(regexp_replace(f5, '[fFdD]$', '') AS DOUBLE) IS NOT NULL
       AND f1 <> '' AND f2 <> '' AND f3 <> ''
       AND TRY_CAST(f4 AS INTEGER) > 0
       AND NOT (TRY_CAST(regexp_replace(f5, '[fFdD]$', '') AS DOUBLE) < 0) AS first_line_valid
FROM checked
