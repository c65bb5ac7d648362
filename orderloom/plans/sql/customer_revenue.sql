WITH known AS (
  SELECT trim(order_id, (SELECT w FROM ws)) AS order_id, arg_min(customer_id, row_id) AS customer_id
  FROM export_rows WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
)
SELECT k.customer_id, count(DISTINCT l.order_id) AS orders, count(*) AS order_lines, count(*) FILTER (WHERE order_tier = 'HIGH') AS high_lines,
       CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount
FROM loaded l LEFT JOIN known k USING (order_id) GROUP BY k.customer_id
