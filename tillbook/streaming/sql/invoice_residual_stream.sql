WITH paid AS (
  SELECT
    invoice_id,
    payment_date,
    if(payment_type = 'inbound', amount, -amount)::DECIMAL(20, 2) AS received,
    received * if(currency = 'JPY', 1, exchange_rate) AS received_jpy
  FROM @posted_links
),
billed AS (
  SELECT
    id AS invoice_id,
    if(type = 'out_refund', -amount_total, amount_total)::DECIMAL(20, 2) AS opening,
    opening * if(currency = 'JPY', 1, exchange_rate) AS opening_jpy
  FROM invoice
  WHERE type IN ('out_invoice', 'out_refund')
)
SELECT
  invoice_id,
  count(*) AS payment_count,
  max(payment_date) AS last_payment_date,
  (opening - sum(received))::DECIMAL(28, 2) AS residual,
  if(count(received_jpy) = count(*), opening_jpy - sum(received_jpy), NULL)::DECIMAL(28, 10)
    AS residual_jpy
FROM billed JOIN paid USING (invoice_id)
GROUP BY invoice_id, opening, opening_jpy
