SELECT
  *, row_number() OVER account AS entry_no, (sum(amount) OVER account)::DECIMAL(28, 2) AS balance
FROM (
  SELECT
    'invoice' AS entry_kind, id AS document_id, partner_id, currency, date_invoice AS entry_date,
    if(type = 'out_refund', -amount_total, amount_total) AS amount
  FROM @booked_invoices
  WHERE type IN ('out_invoice', 'out_refund') AND date_invoice IS NOT NULL
  UNION ALL
  SELECT
    'payment', id, partner_id, currency, payment_date,
    if(payment_type = 'inbound', -amount, amount)
  FROM payment
  WHERE state = 'posted'
)
WHERE partner_id IN (SELECT id FROM partner WHERE is_customer)
WINDOW account AS (
  PARTITION BY partner_id, currency ORDER BY entry_date, entry_kind = 'payment', document_id)
