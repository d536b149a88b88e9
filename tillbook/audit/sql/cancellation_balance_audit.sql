WITH sides AS (
  SELECT id AS sale_id, name, unnest(['customer', 'supplier']) AS side
  FROM trade_order WHERE kind = 'sale' AND is_cancelled
),
lines AS (
  SELECT sale_id, side, l.id
  FROM sides JOIN order_line l ON l.order_id = sale_id AND side = 'customer'
  UNION ALL
  SELECT sale_id, side, l.id
  FROM sides
  JOIN trade_order p ON p.kind = 'purchase' AND p.origin = sides.name AND side = 'supplier'
  JOIN order_line l ON l.order_id = p.id
),
goods AS (
  SELECT
    sale_id, side,
    sum(CASE direction WHEN 'outgoing' THEN done_qty WHEN 'incoming' THEN -done_qty END) AS qty
  FROM lines
  JOIN (
    SELECT
      direction, done_qty, unnest(['customer', 'supplier']) AS side,
      unnest([sale_line_id, purchase_line_id]) AS id
    FROM @done_moves
  ) USING (side, id)
  GROUP BY ALL
),
own AS (
  SELECT sale_id, side, invoice_id
  FROM lines
  JOIN (
    SELECT
      invoice_id, unnest(['customer', 'supplier']) AS side,
      unnest([sale_line_id, purchase_line_id]) AS id
    FROM invoice_line
  ) USING (side, id)
  WHERE invoice_id IN (SELECT id FROM invoice)
),
money AS (
  SELECT
    sale_id, side,
    sum(if(type IN ('out_refund', 'in_refund'), -amount_total, amount_total)) AS amount
  FROM (
    FROM own
    UNION
    SELECT sale_id, side, i.id FROM own JOIN invoice i ON i.refund_invoice_id = own.invoice_id
  )
  JOIN @booked_invoices ON id = invoice_id
  GROUP BY ALL
)
SELECT
  sale_id, side,
  coalesce(qty, 0)::DECIMAL(28, 3) AS net_qty,
  coalesce(amount, 0)::DECIMAL(28, 2) AS net_amount,
  net_qty = 0 AND net_amount = 0 AS balanced
FROM sides LEFT JOIN goods USING (sale_id, side) LEFT JOIN money USING (sale_id, side)
