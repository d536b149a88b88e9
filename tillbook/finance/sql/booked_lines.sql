-- Lines of booked invoices with their amounts in yen.
SELECT
  l.*, i.type, i.company, i.partner_id, i.date_invoice, i.refund_invoice_id,
  if(l.currency <> 'JPY' AND i.exchange_rate <> 0, i.exchange_rate, 1)::DECIMAL(20, 8) AS rate,
  l.price_subtotal * rate AS net_jpy,
  (l.price_total - l.price_subtotal) * rate AS tax_jpy
FROM invoice_line l JOIN @booked_invoices i ON i.id = l.invoice_id
