WITH rows AS (
  SELECT DISTINCT ON (row_id) customer_id,
         date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
           split_part(order_date, '/', 3) || '-' || lpad(split_part(order_date, '/', 1), 2, '0') || '-' || lpad(split_part(order_date, '/', 2), 2, '0') AS DATE) END)::DATE AS month,
         TRY_CAST(printf('%.15g', sales) AS DECIMAL(12,4)) AS sales
  FROM export_rows
),
cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM rows WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(DISTINCT customer_id) AS customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS share, CAST(sum(sales) AS DECIMAL(22,4)) AS sales
FROM rows JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
WHERE month IS NOT NULL
GROUP BY cohort_month, month, cohort_size
