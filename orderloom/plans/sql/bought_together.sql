WITH held AS (
  SELECT DISTINCT order_id, trim(translate(sub_category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), (SELECT w || chr(160) FROM ws)) AS sub
  FROM loaded
),
each AS (SELECT sub, count(*) AS n FROM held GROUP BY sub),
pairs AS (SELECT a.sub AS a, b.sub AS b, count(*) AS n FROM held a JOIN held b ON a.order_id = b.order_id AND a.sub < b.sub GROUP BY ALL)
SELECT a AS sub_category_a, b AS sub_category_b, p.n AS orders_both, x.n AS orders_a, y.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM loaded) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs p JOIN each x ON x.sub = a JOIN each y ON y.sub = b
