-- The report made of the settlement rows in "selected".
SELECT
  row_number() OVER (
    ORDER BY raw.sale_name, raw.number, shop_name, raw.paid_on, raw.create_ts, payment_id,
      invoice_id) AS row_no,
  * EXCLUDE (raw, status),
  (raw.invoice_sign * invoice_amount
    + sum(raw.payment_sign * payment_amount) OVER so_far)::DECIMAL(28, 2) AS residual,
  CASE WHEN bool_and(payment_amount_jpy IS NOT NULL) OVER so_far THEN
    raw.invoice_sign * invoice_amount_jpy + sum(raw.payment_sign * payment_amount_jpy) OVER so_far
  END::DECIMAL(28, 10) AS residual_jpy,
  status
FROM selected
WINDOW so_far AS (PARTITION BY invoice_id ORDER BY raw.paid_on, raw.create_ts, payment_id)
