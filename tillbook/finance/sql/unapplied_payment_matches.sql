SELECT
  p.id AS payment_id,
  count(i.id) AS candidate_count,
  first(i.id ORDER BY i.date_invoice DESC, i.id) AS invoice_id,
  min(p.payment_date - i.date_invoice)::INT AS days_apart
FROM payment p
LEFT JOIN invoice i
  ON i.state = 'open' AND i.partner_id = p.partner_id AND i.currency = p.currency
 AND i.amount_total = p.amount AND p.payment_date - i.date_invoice BETWEEN 0 AND 120
 AND if(
   p.payment_type = 'inbound',
   i.type IN ('out_invoice', 'in_refund'),
   i.type IN ('in_invoice', 'out_refund'))
WHERE p.state = 'posted' AND p.id NOT IN (SELECT payment_id FROM invoice_payment)
GROUP BY p.id
