WITH settled AS @settlement_rows,
paid AS (
  SELECT raw.company, strftime(raw.paid_on, '%Y-%m') AS month, payment_id, invoice_id FROM settled
  WHERE payment_flag = 'P' AND raw.type IN ('out_invoice', 'out_refund')
),
payments AS (
  SELECT company, month, payment_id FROM paid
  UNION
  SELECT paid.company, month, link.payment_id
  FROM paid
  JOIN invoice refund ON refund.refund_invoice_id = paid.invoice_id
  JOIN invoice_payment link ON link.invoice_id = refund.id
),
seeds AS (
  SELECT DISTINCT company, strftime(local_day, '%Y-%m') AS month, direction, group_id
  FROM @done_moves
  WHERE picking_id IS NOT NULL AND local_day IS NOT NULL
    AND if(direction = 'outgoing', group_sale_id, purchase_line_id) IS NOT NULL
),
delivered AS (
  SELECT
    s.company, month, move_id, order_number, d.invoice_flag,
    coalesce(o.date_order, m.scheduled_ts) AS ordered_ts,
    coalesce(b.amount_jpy, 0) AS amount_jpy,
    coalesce(b.invoice_number, '') AS numbers,
    row_number() OVER (PARTITION BY s.company, month ORDER BY order_number, move_id)
      - row_number() OVER (PARTITION BY s.company, month, numbers ORDER BY order_number, move_id)
      AS run
  FROM @delivery_details d
  JOIN stock_move m ON m.id = d.move_id
  JOIN seeds s ON s.group_id = m.group_id AND s.direction = 'outgoing'
  JOIN order_line l ON l.id = m.sale_line_id
  JOIN trade_order o ON o.id = l.order_id
  LEFT JOIN @sale_line_billing b ON b.sale_line_id = l.id AND b.invoice_flag = d.invoice_flag
)
SELECT
  'payment' AS report, company, month,
  row_number() OVER (
    PARTITION BY company, month
    ORDER BY raw.sale_name, raw.number, shop_name, raw.paid_on, raw.create_ts, payment_id,
      invoice_id) AS row_no,
  payment_id AS source_id, order_number, invoice_number, payment_flag AS flag,
  payment_amount_jpy AS amount_jpy,
  (raw.invoice_sign * invoice_amount
    + sum(raw.payment_sign * payment_amount) OVER so_far)::DECIMAL(28, 2) AS residual,
  CASE WHEN bool_and(payment_amount_jpy IS NOT NULL) OVER so_far THEN
    raw.invoice_sign * invoice_amount_jpy + sum(raw.payment_sign * payment_amount_jpy) OVER so_far
  END::DECIMAL(28, 10) AS residual_jpy,
  NULL::BIGINT AS line_no
FROM payments JOIN settled USING (payment_id)
WINDOW so_far AS (
  PARTITION BY company, month, invoice_id ORDER BY raw.paid_on, raw.create_ts, payment_id)
UNION ALL
SELECT
  'delivery', company, month,
  row_number() OVER (PARTITION BY company, month ORDER BY ordered_ts, order_number, move_id),
  move_id, order_number, numbers, invoice_flag, amount_jpy, NULL, NULL,
  if(numbers = '', 1,
    row_number() OVER (PARTITION BY company, month, numbers, run ORDER BY order_number, move_id))
FROM delivered
UNION ALL
SELECT
  'receipt', s.company, month,
  row_number() OVER (
    PARTITION BY s.company, month ORDER BY order_number, o.date_order, move_id, sale_id),
  move_id, order_number, coalesce(b.invoice_number, ''), d.invoice_flag, coalesce(b.amount_jpy, 0),
  NULL, NULL, NULL
FROM @receipt_details d
JOIN stock_move m ON m.id = d.move_id
JOIN seeds s ON s.group_id = m.group_id AND s.direction = 'incoming'
JOIN order_line l ON l.id = m.purchase_line_id
JOIN trade_order o ON o.id = l.order_id
LEFT JOIN @purchase_line_billing b ON b.purchase_line_id = l.id AND b.invoice_flag = d.invoice_flag
