WITH sales AS (
  SELECT *, if(state = 'draft', 'sale', state) AS new_state FROM trade_order
  WHERE kind = 'sale' AND workflow_id IN (
    SELECT id FROM ledger_setup WHERE kind = 'workflow' AND name = 'Storefront Sale Automatic')
),
validated AS (
  FROM stock_move
  WHERE order_id IN (SELECT id FROM sales)
    AND picking_state IN ('draft', 'confirmed', 'assigned') AND state <> 'cancel'
),
moved AS (
  SELECT sale_line_id, direction, quantity AS done_qty FROM validated
  UNION ALL
  SELECT sale_line_id, direction, done_qty FROM @done_moves ANTI JOIN validated USING (id)
),
remainders AS (
  SELECT
    s.id AS sale_id,
    l.price_unit,
    if(s.state = 'draft' OR p.invoice_policy = 'order', l.quantity, (
      SELECT coalesce(
        sum(CASE direction WHEN 'outgoing' THEN done_qty WHEN 'incoming' THEN -done_qty END), 0)
      FROM moved WHERE sale_line_id = l.id
    )) - (
      SELECT coalesce(sum(b.quantity), 0)
      FROM invoice_line b JOIN invoice i ON i.id = b.invoice_id
      WHERE b.sale_line_id = l.id AND i.type = 'out_invoice' AND i.state <> 'cancel'
    ) AS remainder
  FROM sales s
  JOIN order_line l ON l.order_id = s.id
  LEFT JOIN product p ON p.id = l.product_id
  WHERE s.new_state IN ('sale', 'done')
    AND (s.state = 'draft' OR s.invoice_status = 'to invoice'
      OR s.id IN (SELECT order_id FROM validated))
)
SELECT
  s.id AS sale_id,
  s.new_state,
  (SELECT count(*) FROM validated WHERE order_id = s.id) AS validated_moves,
  count(r.remainder) AS invoiced_lines,
  coalesce(sum(r.remainder * r.price_unit), 0)::DECIMAL(38, 9) AS invoiced_amount,
  least(invoiced_lines, 1) + (
    SELECT count(DISTINCT i.id)
    FROM invoice i
    JOIN invoice_line b ON b.invoice_id = i.id
    JOIN order_line l ON l.id = b.sale_line_id
    WHERE i.state = 'draft' AND l.order_id = s.id
  ) AS opened_invoices
FROM sales s
LEFT JOIN remainders r ON r.sale_id = s.id AND r.remainder > 0
GROUP BY s.id, s.new_state
