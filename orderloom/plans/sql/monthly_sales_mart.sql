WITH rows AS (
  SELECT DISTINCT ON (row_id)
         date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
           split_part(order_date, '/', 3) || '-' || lpad(split_part(order_date, '/', 1), 2, '0') || '-' || lpad(split_part(order_date, '/', 2), 2, '0') AS DATE) END)::DATE AS month,
         trim(market_area, (SELECT w FROM ws)) AS market_area, trim(category, (SELECT w FROM ws)) AS category, order_id, customer_id, quantity,
         TRY_CAST(printf('%.15g', sales) AS DECIMAL(12,4)) AS sales, TRY_CAST(printf('%.15g', profit) AS DECIMAL(12,4)) AS profit
  FROM export_rows
)
SELECT CASE grouping(month, market_area, category) WHEN 0 THEN 'category' WHEN 1 THEN 'market_area' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, market_area, category, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales) AS DECIMAL(22,4)) AS sales, CAST(sum(profit) AS DECIMAL(22,4)) AS profit
FROM rows GROUP BY ROLLUP (month, market_area, category)
