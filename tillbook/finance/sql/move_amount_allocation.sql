WITH shares AS (
  SELECT
    id AS move_id,
    sale_line_id,
    done_qty AS quantity,
    (
      SELECT coalesce(sum(l.price_subtotal), 0) * 100
      FROM invoice_line l JOIN invoice i ON i.id = l.invoice_id
      WHERE l.sale_line_id = m.sale_line_id AND i.type = 'out_invoice' AND i.state <> 'cancel'
    )::HUGEINT AS cents,
    (sum(done_qty * 1000) OVER (PARTITION BY sale_line_id ORDER BY id))::HUGEINT AS part,
    (sum(done_qty * 1000) OVER (PARTITION BY sale_line_id))::HUGEINT AS whole
  FROM @done_moves m
  WHERE direction = 'outgoing' AND sale_line_id IS NOT NULL AND done_qty > 0
)
SELECT
  move_id, sale_line_id, quantity,
  ((share - lag(share, 1, 0) OVER (PARTITION BY sale_line_id ORDER BY move_id))::DECIMAL(28, 0)
    * 0.01)::DECIMAL(28, 2) AS allocated_amount
FROM (SELECT *, sign(cents) * ((2 * abs(cents) * part + whole) // (2 * whole)) AS share FROM shares)
