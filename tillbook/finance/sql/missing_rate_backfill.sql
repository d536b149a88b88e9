SELECT
  d.document_kind, d.id AS document_id, d.currency, donor.id AS donor_id,
  donor.exchange_rate AS proposed_rate,
  (d.amount::DECIMAL(20, 2) * donor.exchange_rate)::DECIMAL(28, 10) AS amount_jpy
FROM (
  SELECT
    'invoice' AS document_kind, id, currency, exchange_rate, date_invoice AS day,
    amount_total AS amount
  FROM invoice
  UNION ALL
  SELECT 'payment', id, currency, exchange_rate, payment_date, amount FROM payment
) d
LEFT JOIN @booked_invoices donor
  ON donor.currency = d.currency AND donor.exchange_rate > 0 AND donor.date_invoice <= d.day
WHERE d.currency <> 'JPY' AND coalesce(d.exchange_rate, 0) = 0
QUALIFY row_number() OVER (
  PARTITION BY d.document_kind, d.id ORDER BY donor.date_invoice DESC, donor.id DESC) = 1
