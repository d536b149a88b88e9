SELECT
  company, type, partner_id, currency,
  count(*) AS invoice_count,
  sum(owed)::DECIMAL(28, 2) AS balance,
  sum(if(age <= 30, owed, 0))::DECIMAL(28, 2) AS days_0_30,
  sum(if(age > 30 AND age <= 60, owed, 0))::DECIMAL(28, 2) AS days_31_60,
  sum(if(age > 60 AND age <= 90, owed, 0))::DECIMAL(28, 2) AS days_61_90,
  sum(if(age > 90, owed, 0))::DECIMAL(28, 2) AS days_over_90
FROM (
  SELECT
    i.*,
    DATE '2024-12-31' - i.date_invoice AS age,
    i.amount_total + coalesce((
      SELECT sum(
        if(p.payment_type = if(i.type = 'out_invoice', 'inbound', 'outbound'), -p.amount, p.amount))
      FROM @posted_links p
      WHERE p.invoice_id = i.id AND p.currency = i.currency AND p.payment_date <= '2024-12-31'
    ), 0) AS owed
  FROM invoice i
  WHERE i.state = 'open' AND i.type IN ('out_invoice', 'in_invoice')
)
WHERE age >= 0 AND owed > 0
GROUP BY ALL
