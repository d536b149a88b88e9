SELECT
  company, currency, month,
  count(*) AS payment_count,
  sum(greatest(difference, 0))::DECIMAL(28, 10) AS gain_jpy,
  sum(least(difference, 0))::DECIMAL(28, 10) AS loss_jpy,
  sum(difference)::DECIMAL(28, 10) AS net_jpy
FROM (
  SELECT
    i.company, i.currency, strftime(p.payment_date, '%Y-%m') AS month,
    if(p.payment_type = 'inbound', p.amount, -p.amount)::DECIMAL(20, 2)
      * (p.exchange_rate - i.exchange_rate) AS difference
  FROM (FROM @posted_links QUALIFY count(*) OVER (PARTITION BY id) = 1) p
  JOIN @booked_invoices i ON i.id = p.invoice_id AND i.currency = p.currency
  WHERE p.currency <> 'JPY' AND p.exchange_rate > 0 AND i.exchange_rate > 0
)
GROUP BY ALL
