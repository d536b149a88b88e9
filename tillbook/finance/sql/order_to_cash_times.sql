WITH billed AS (
  SELECT l.order_id, b.invoice_id, b.date_invoice
  FROM @booked_lines b JOIN order_line l ON l.id = b.sale_line_id
  WHERE b.type = 'out_invoice'
)
SELECT
  *,
  (last_paid_on - ordered_on)::INT AS days_to_cash,
  CASE
    WHEN last_paid_on IS NOT NULL THEN 'paid' WHEN invoiced_on IS NOT NULL THEN 'invoiced'
    WHEN shipped_on IS NOT NULL THEN 'shipped' ELSE 'ordered'
  END AS stage
FROM (
  SELECT
    s.id AS sale_id,
    (s.date_order + INTERVAL 9 HOUR)::DATE AS ordered_on,
    (
      SELECT min(m.local_day) FROM @done_moves m JOIN order_line l ON l.id = m.sale_line_id
      WHERE l.order_id = s.id AND m.direction = 'outgoing'
    ) AS shipped_on,
    (SELECT min(date_invoice) FROM billed WHERE order_id = s.id) AS invoiced_on,
    (
      SELECT max(p.payment_date) FROM billed JOIN @posted_links p USING (invoice_id)
      WHERE order_id = s.id AND p.payment_type = 'inbound'
    ) AS last_paid_on
  FROM trade_order s
  WHERE s.kind = 'sale' AND s.state IN ('sale', 'done')
)
