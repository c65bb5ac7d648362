-- stored_orders after one load of the whole feed, stamped 2024-06-01 00:00:00 UTC.
SELECT s.order_id, s.category, s.sub_category, s.quantity, s.unit_price, s.total_amount, s.order_tier, s.processed_at
FROM stored_orders s ANTI JOIN winners w USING (order_id, sub_category)
UNION ALL
SELECT order_id, category, sub_category, quantity, stored_price, stored_total, order_tier,
       TIMESTAMPTZ '2024-06-01 00:00:00+00'
FROM winners
