SELECT
  product_id, month,
  count(*) AS line_count,
  count(returned) AS returned_lines,
  sum(shipped)::DECIMAL(28, 3) AS shipped_qty,
  coalesce(sum(returned), 0)::DECIMAL(28, 3) AS returned_qty,
  returned_qty::DOUBLE / nullif(shipped_qty, 0) AS return_rate
FROM (
  SELECT
    sale_line_id, product_id, strftime(min(local_day), '%Y-%m') AS month, sum(done_qty) AS shipped
  FROM @done_moves
  WHERE sale_line_id IS NOT NULL AND direction = 'outgoing' AND reverses_id IS NULL
    AND local_day IS NOT NULL
  GROUP BY ALL
)
LEFT JOIN (
  SELECT sale_line_id, product_id, sum(done_qty) AS returned
  FROM @done_moves
  WHERE direction = 'incoming'
  GROUP BY ALL
) USING (sale_line_id, product_id)
GROUP BY product_id, month
