-- Posted payments with the invoices they settle: the shown columns, and under "raw" what the
-- reports filter and sort on.
SELECT
  p.id AS payment_id,
  i.id AS invoice_id,
  coalesce(
    l.sale_name,
    CASE i.type WHEN 'out_invoice' THEN i.origin WHEN 'out_refund' THEN original.origin END,
    '') AS order_number,
  coalesce(shop.ref, '') AS shop_code,
  shop.name AS shop_name,
  j.name AS payment_method,
  coalesce(j.company_name, '') AS journal_company_name,
  if(p.payment_type = 'inbound', 'P', 'R') AS payment_flag,
  coalesce(i.number, '') AS invoice_number,
  coalesce(strftime(i.date_invoice, '%Y/%m/%d'), '') AS invoice_date,
  i.amount_total AS invoice_amount,
  (i.amount_total::DECIMAL(20, 2) * if(i.currency = 'JPY', 1, i.exchange_rate))::DECIMAL(28, 10)
    AS invoice_amount_jpy,
  strftime(p.payment_date, '%Y/%m/%d') AS payment_date,
  p.amount AS payment_amount,
  (p.amount::DECIMAL(20, 2) * if(p.currency = 'JPY', 1, p.exchange_rate))::DECIMAL(28, 10)
    AS payment_amount_jpy,
  coalesce(p.exchange_rate, 0)::DECIMAL(16, 8) AS payment_exchange_rate,
  coalesce(i.mid, '') AS mid,
  CASE i.state
    WHEN 'draft' THEN 'Draft' WHEN 'open' THEN 'Open' WHEN 'in_payment' THEN 'In Payment'
    WHEN 'paid' THEN 'Paid' WHEN 'cancel' THEN 'Cancelled' ELSE ''
  END AS status,
  {
    sale_id: l.sale_id, sale_name: l.sale_name, number: i.number, type: i.type,
    company: i.company, refund_invoice_id: i.refund_invoice_id, paid_on: p.payment_date,
    create_ts: p.create_ts, payer_id: p.partner_id, payment_kind: j.payment_kind,
    payment_type: p.payment_type,
    invoice_sign: if(i.type = 'out_invoice', 1, -1),
    payment_sign: if(p.payment_type = 'inbound', -1, 1)
  } AS raw
FROM (SELECT DISTINCT * FROM invoice_payment) link
JOIN payment p ON p.id = link.payment_id AND p.state = 'posted'
JOIN invoice i ON i.id = link.invoice_id
JOIN partner shop ON shop.id = i.partner_id
JOIN ledger_setup j ON j.id = p.journal_id AND j.kind = 'journal'
JOIN @invoice_order_lineage l ON l.invoice_id = i.id
LEFT JOIN invoice original ON original.id = i.refund_invoice_id
