SELECT order_tier, count(*) AS rows, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
       count(*) FILTER (WHERE processed_at = TIMESTAMPTZ '2024-06-01 00:00:00+00') AS written_rows
FROM loaded GROUP BY order_tier
