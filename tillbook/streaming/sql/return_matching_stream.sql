SELECT
  r.id AS return_move_id, s.id AS shipment_move_id, s.sale_line_id,
  s.scheduled_ts AS shipped_ts, r.scheduled_ts AS returned_ts,
  s.done_qty AS shipped_qty, r.done_qty AS returned_qty
FROM @done_moves r
JOIN @done_moves s ON s.sale_line_id = r.sale_line_id AND s.picking_id = r.reverses_id
WHERE r.direction = 'incoming' AND s.direction = 'outgoing'
  AND r.scheduled_ts BETWEEN s.scheduled_ts AND s.scheduled_ts + INTERVAL 720 HOUR
