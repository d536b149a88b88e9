-- The report grown from "seeds", billed by "entries". Unbilled moves stay if "options" says so.
WITH billed AS (
  SELECT
    d.*,
    coalesce(o.date_order, m.scheduled_ts) AS ordered_ts,
    coalesce(b.amount, 0) AS amount,
    coalesce(b.tax_amount, 0) AS tax_amount,
    coalesce(b.amount_jpy, 0) AS amount_jpy,
    coalesce(b.tax_amount_jpy, 0) AS tax_amount_jpy,
    coalesce(b.exchange_rate, 0)::DECIMAL(16, 8) AS exchange_rate,
    coalesce(b.invoice_number, '') AS invoice_number,
    coalesce(b.status, '') AS status
  FROM @delivery_details d
  JOIN stock_move m ON m.id = d.move_id
  JOIN order_line l ON l.id = m.sale_line_id
  JOIN trade_order o ON o.id = l.order_id
  LEFT JOIN @billing_totals b ON b.line_id = l.id AND b.invoice_flag = d.invoice_flag
  WHERE (b.line_id IS NOT NULL OR (SELECT keep_unbilled FROM options))
    AND m.group_id IN (
      SELECT group_id FROM seeds
      WHERE company = 'JP01' AND picking_id IS NOT NULL AND group_sale_id IS NOT NULL)
),
runs AS (
  SELECT
    *,
    row_number() OVER (ORDER BY order_number, move_id)
      - row_number() OVER (PARTITION BY invoice_number ORDER BY order_number, move_id) AS run
  FROM billed
)
SELECT
  row_number() OVER (ORDER BY ordered_ts, order_number, move_id) AS row_no,
  move_id, order_number, shop_code, shop_name, payment_method, invoice_flag, date, product_code,
  product_name, supplier_product_code,
  if(invoice_number = '', 1,
    row_number() OVER (PARTITION BY invoice_number, run ORDER BY order_number, move_id)) AS line_no,
  quantity, amount, tax_amount, amount_jpy, tax_amount_jpy, exchange_rate, invoice_number,
  unified_number, status
FROM runs
