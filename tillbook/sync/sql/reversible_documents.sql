-- For each sale in "cancelled": its own and its purchases' pickings and invoices to reverse.
WITH affected AS (
  SELECT id AS sale_id, id AS order_id, 'customer' AS side FROM cancelled
  UNION ALL
  SELECT s.id, p.id, 'supplier'
  FROM cancelled s JOIN trade_order p ON p.kind = 'purchase' AND p.origin = s.name
)
SELECT sale_id, order_id, side || '_return' AS action, m.picking_id AS source_id
FROM affected JOIN stock_move m USING (order_id)
WHERE m.picking_id IS NOT NULL AND m.picking_state = 'done' AND m.reverses_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM stock_move WHERE reverses_id = m.picking_id)
UNION
SELECT sale_id, order_id, side || '_credit', i.id
FROM affected
JOIN order_line l USING (order_id)
JOIN (
  SELECT invoice_id, sale_line_id AS id, 'customer' AS side, 'out_invoice' AS type FROM invoice_line
  UNION ALL
  SELECT invoice_id, purchase_line_id, 'supplier', 'in_invoice' FROM invoice_line
) billed USING (id, side)
JOIN invoice i ON i.id = billed.invoice_id AND i.type = billed.type
WHERE i.state IN ('open', 'in_payment', 'paid') AND i.refund_invoice_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM invoice WHERE refund_invoice_id = i.id)
