WITH placed AS (
  SELECT l.*, w.modified_at, w.object_key, w.line_no,
         trim(translate(l.order_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), (SELECT w || chr(160) FROM ws)) AS folded_order,
         trim(translate(l.sub_category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), (SELECT w || chr(160) FROM ws)) AS folded_sub
  FROM loaded l LEFT JOIN winners w USING (order_id, sub_category)
)
SELECT order_id, category, sub_category, quantity, unit_price, total_amount, order_tier, processed_at
FROM placed
QUALIFY row_number() OVER (PARTITION BY folded_order, folded_sub
  ORDER BY modified_at DESC NULLS LAST, object_key DESC NULLS LAST, line_no DESC NULLS LAST, processed_at DESC, order_id, sub_category) = 1
