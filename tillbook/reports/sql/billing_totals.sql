-- Totals of the "entries": order line, flag and the id of an invoice line.
SELECT
  e.line_id,
  e.invoice_flag,
  if(count(DISTINCT l.price_unit) = 1, min(l.price_unit), 0)::DECIMAL(18, 6) AS price_unit,
  sum(l.price_subtotal)::DECIMAL(28, 2) AS amount,
  sum(l.price_total - l.price_subtotal)::DECIMAL(28, 2) AS tax_amount,
  sum(l.price_subtotal * if(l.currency <> 'JPY', i.rate, 1))::DECIMAL(28, 10) AS amount_jpy,
  sum((l.price_total - l.price_subtotal) * if(l.currency <> 'JPY', i.rate, 1))::DECIMAL(28, 10)
    AS tax_amount_jpy,
  if(count(DISTINCT i.rate) = 1, min(i.rate), 0)::DECIMAL(16, 8) AS exchange_rate,
  string_agg(coalesce(i.number, ''), ',' ORDER BY i.id) AS invoice_number,
  CASE list(DISTINCT i.state)
    WHEN ['draft'] THEN 'Draft' WHEN ['open'] THEN 'Open' WHEN ['in_payment'] THEN 'In Payment'
    WHEN ['paid'] THEN 'Paid' ELSE 'N/A'
  END AS status
FROM entries e
JOIN invoice_line l ON l.id = e.invoice_line_id
JOIN (SELECT *, if(exchange_rate <> 0, exchange_rate, 1)::DECIMAL(20, 8) AS rate FROM invoice) i
  ON i.id = l.invoice_id AND i.state <> 'cancel'
GROUP BY ALL
