SELECT
  *,
  (sum(qty_in - qty_out) OVER (PARTITION BY company, product_id ORDER BY move_date))
    ::DECIMAL(28, 3) AS balance
FROM (
  SELECT
    company, product_id, local_day AS move_date,
    sum(if(direction = 'incoming', done_qty, 0))::DECIMAL(28, 3) AS qty_in,
    sum(if(direction = 'outgoing', done_qty, 0))::DECIMAL(28, 3) AS qty_out
  FROM @done_moves
  WHERE direction IN ('incoming', 'outgoing') AND local_day IS NOT NULL
  GROUP BY ALL
)
