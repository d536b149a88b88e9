SELECT
  partner_id,
  window_start,
  count(*) AS move_count,
  sum(if(direction = 'outgoing', done_qty, 0))::DECIMAL(28, 3) AS shipped_qty,
  sum(if(direction = 'incoming', done_qty, 0))::DECIMAL(28, 3) AS returned_qty
FROM (SELECT *, local_day - unnest(range(7))::INT AS window_start FROM @done_moves)
WHERE sale_line_id IS NOT NULL AND partner_id IS NOT NULL AND local_day IS NOT NULL
  AND direction IN ('outgoing', 'incoming')
GROUP BY ALL
