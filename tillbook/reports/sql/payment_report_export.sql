SELECT * EXCLUDE (payment_id, invoice_id) REPLACE (
  format('{:,}', round(invoice_amount)::BIGINT) AS invoice_amount,
  coalesce(format('{:,}', round(invoice_amount_jpy)::BIGINT), '') AS invoice_amount_jpy,
  format('{:,}', round(payment_amount)::BIGINT) AS payment_amount,
  coalesce(format('{:,}', round(payment_amount_jpy)::BIGINT), '') AS payment_amount_jpy,
  format(
    '{}{:,}.{}',
    if(payment_exchange_rate < 0, '-', ''),
    trunc(abs(payment_exchange_rate))::BIGINT,
    split_part(payment_exchange_rate::VARCHAR, '.', 2)) AS payment_exchange_rate,
  format('{:,}', round(residual)::BIGINT) AS residual,
  coalesce(format('{:,}', round(residual_jpy)::BIGINT), '') AS residual_jpy
)
FROM @payment_report
