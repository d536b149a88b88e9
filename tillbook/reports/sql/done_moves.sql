SELECT
  *,
  coalesce(list_sum([line.qty_done FOR line IN move_lines IF line.state = 'done']), 0)
    ::DECIMAL(28, 3) AS done_qty,
  coalesce(len([1 FOR line IN move_lines IF line.state = 'done']) > 0, false) AS has_done_line,
  (scheduled_ts + INTERVAL 9 HOUR)::DATE AS local_day
FROM stock_move
WHERE state = 'done'
