SELECT order_id, category, sub_category, quantity, unit_price, total_amount, tier AS order_tier,
       CASE WHEN tier = order_tier THEN processed_at ELSE TIMESTAMPTZ '2024-06-01 00:00:00+00' END AS processed_at
FROM (SELECT DISTINCT *, CASE WHEN quantity * unit_price < 250 THEN 'LOW' WHEN quantity * unit_price < 2500 THEN 'MEDIUM' ELSE 'HIGH' END AS tier
      FROM stored_orders)
