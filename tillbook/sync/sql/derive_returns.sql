WITH cancelled AS (FROM trade_order WHERE kind = 'sale' AND is_cancelled)
SELECT
  m.id AS source_move_id, d.sale_id, m.picking_id AS reverses_id,
  if(m.direction = 'outgoing', 'incoming', 'outgoing') AS direction,
  s.cancel_ts AS scheduled_ts, m.done_qty AS quantity, m.product_id, m.partner_id, m.group_id,
  m.sale_line_id, m.purchase_line_id
FROM @done_moves m
JOIN @reversible_documents d
  ON d.action LIKE '%return' AND d.source_id = m.picking_id AND d.order_id = m.order_id
JOIN cancelled s ON s.id = d.sale_id
WHERE m.direction IN ('outgoing', 'incoming') AND m.picking_state = 'done' AND m.reverses_id IS NULL
QUALIFY d.sale_id = min(d.sale_id) OVER (PARTITION BY m.id)
