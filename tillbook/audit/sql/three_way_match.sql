SELECT
  *,
  CASE
    WHEN billed_qty > received_qty THEN 'over_billed'
    WHEN billed_qty < received_qty THEN 'under_billed'
    WHEN received_qty > ordered_qty THEN 'over_received'
    WHEN received_qty < ordered_qty THEN 'under_received'
    ELSE 'matched'
  END AS finding
FROM (
  SELECT
    l.id AS purchase_line_id,
    p.partner_id AS supplier_id,
    l.quantity AS ordered_qty,
    coalesce((
      SELECT sum(CASE direction WHEN 'incoming' THEN done_qty WHEN 'outgoing' THEN -done_qty END)
      FROM @done_moves m WHERE m.purchase_line_id = l.id
    ), 0)::DECIMAL(28, 3) AS received_qty,
    coalesce((
      SELECT sum(CASE type WHEN 'in_invoice' THEN b.quantity WHEN 'in_refund' THEN -b.quantity END)
      FROM @booked_lines b WHERE b.purchase_line_id = l.id
    ), 0)::DECIMAL(28, 3) AS billed_qty,
    EXISTS (
      SELECT 1 FROM @booked_lines b
      WHERE b.purchase_line_id = l.id AND type = 'in_invoice' AND b.price_unit <> l.price_unit
    ) AS price_differs
  FROM order_line l
  JOIN trade_order p ON p.id = l.order_id AND p.kind = 'purchase'
  WHERE p.state IN ('purchase', 'done')
)
