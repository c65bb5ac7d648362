-- Every distinct landed line except each object's first, with the outcome of
-- every check of the load. DuckDB cannot read hexadecimal floats or the d/f
-- suffix, so the suffix is cut before the cast and hexadecimal prices, which
-- the feed does not use, would be reported as non_numeric here.
WITH ws AS (
  -- whitespace as the line parser sees it: U+0001..U+0020 (U+0000 cannot occur in text)
  SELECT chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32) AS w
),
lines AS (
  SELECT DISTINCT object_key, line_no, line FROM feed_lines WHERE line_no <> 1
),
split AS (
  SELECT object_key, line_no, line,
         trim(line, (SELECT w FROM ws)) = '' AS is_blank,
         string_split(line, ',') AS fields
  FROM lines
),
trimmed AS (
  SELECT *, len(fields) AS n_fields,
         CASE WHEN len(fields) = 5 THEN trim(fields[1], (SELECT w FROM ws)) END AS f1,
         CASE WHEN len(fields) = 5 THEN trim(fields[2], (SELECT w FROM ws)) END AS f2,
         CASE WHEN len(fields) = 5 THEN trim(fields[3], (SELECT w FROM ws)) END AS f3,
         CASE WHEN len(fields) = 5 THEN trim(fields[4], (SELECT w FROM ws)) END AS f4,
         CASE WHEN len(fields) = 5 THEN trim(fields[5], (SELECT w FROM ws)) END AS f5
  FROM split
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(f5, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN TRY_CAST(regexp_replace(f5, '[fFdD]$', '') AS DOUBLE) END AS p
  FROM trimmed
),
parsed AS (
  SELECT *,
         CASE WHEN is_blank THEN 'blank_line'
              WHEN n_fields <> 5 THEN 'wrong_field_count'
              WHEN q IS NULL OR p IS NULL THEN 'non_numeric' END AS parse_error
  FROM typed
),
ruled AS (
  SELECT *,
         COALESCE(parse_error,
           CASE WHEN f1 = '' THEN 'empty_order_id'
                WHEN f2 = '' THEN 'empty_category'
                WHEN f3 = '' THEN 'empty_sub_category'
                WHEN q <= 0 THEN 'non_positive_quantity'
                WHEN p < 0 THEN 'negative_unit_price' END) AS reject_reason
  FROM parsed
),
valued AS (
  SELECT object_key, line_no, line, is_blank, fields, n_fields, f1, f2, f3, f4, f5, q, p, parse_error, reject_reason,
         CASE WHEN parse_error IS NULL THEN f1 END AS order_id,
         CASE WHEN parse_error IS NULL THEN f2 END AS category,
         CASE WHEN parse_error IS NULL THEN f3 END AS sub_category,
         CASE WHEN parse_error IS NULL THEN q END AS quantity,
         CASE WHEN parse_error IS NULL THEN p END AS unit_price,
         CASE WHEN reject_reason IS NULL THEN q * p END AS total_amount,
         CASE WHEN reject_reason IS NULL THEN TRY_CAST(printf('%.15g', p) AS DECIMAL(12,4)) END AS stored_price,
         CASE WHEN reject_reason IS NULL THEN TRY_CAST(printf('%.15g', q * p) AS DECIMAL(14,2)) END AS stored_total
  FROM ruled
),
tiered AS (
  SELECT *,
         CASE WHEN reject_reason IS NULL THEN
           CASE WHEN total_amount < 100 THEN 'LOW' WHEN total_amount < 1000 THEN 'MEDIUM' ELSE 'HIGH' END
         END AS order_tier,
         CASE WHEN reject_reason IS NULL THEN
           CASE WHEN length(order_id) > 50 THEN 'too_long_order_id'
                WHEN length(category) > 100 THEN 'too_long_category'
                WHEN length(sub_category) > 100 THEN 'too_long_sub_category'
                WHEN isnan(unit_price) OR isinf(unit_price) THEN 'bad_price'
                WHEN stored_price IS NULL THEN 'price_out_of_range'
                WHEN isnan(total_amount) OR isinf(total_amount) THEN 'bad_total'
                WHEN stored_total IS NULL THEN 'total_out_of_range' END
         END AS violation
  FROM valued
)
SELECT *, COALESCE(reject_reason, CASE WHEN violation IS NOT NULL THEN 'contract_violation' END, 'valid') AS outcome
FROM tiered
