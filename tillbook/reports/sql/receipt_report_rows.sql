-- The report grown from "seeds", billed by "entries" and narrowed as "options" says.
SELECT
  row_number() OVER (ORDER BY d.order_number, o.date_order, d.move_id, d.sale_id) AS row_no,
  d.*,
  coalesce(b.price_unit, 0) AS price_unit,
  coalesce(b.amount, 0) AS amount,
  coalesce(b.tax_amount, 0) AS tax_amount,
  coalesce(b.amount_jpy, 0) AS amount_jpy,
  coalesce(b.tax_amount_jpy, 0) AS tax_amount_jpy,
  coalesce(b.exchange_rate, 0)::DECIMAL(16, 8) AS exchange_rate,
  coalesce(b.invoice_number, '') AS invoice_number,
  coalesce(b.status, '') AS status
FROM @receipt_details d
JOIN stock_move m ON m.id = d.move_id
JOIN order_line l ON l.id = m.purchase_line_id
JOIN trade_order o ON o.id = l.order_id
LEFT JOIN @billing_totals b ON b.line_id = l.id AND b.invoice_flag = d.invoice_flag
LEFT JOIN trade_order sale ON sale.id = d.sale_id
LEFT JOIN partner shop ON shop.id = sale.partner_id
WHERE (b.line_id IS NOT NULL OR (SELECT keep_unbilled FROM options))
  AND (shop.company_type = 'company' OR (SELECT any_store FROM options))
  AND m.group_id IN (
    SELECT group_id FROM seeds
    WHERE company = 'JP01' AND picking_id IS NOT NULL AND purchase_line_id IS NOT NULL)
