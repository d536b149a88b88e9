SELECT
  journal_id, mid, payment_date, currency, journal_company_name,
  count(*) AS payment_count,
  sum(if(payment_type = 'inbound', amount, 0))::DECIMAL(28, 2) AS received,
  sum(if(payment_type = 'inbound', 0, amount))::DECIMAL(28, 2) AS paid_out,
  (received - paid_out)::DECIMAL(28, 2) AS net
FROM (
  SELECT
    p.*,
    coalesce(j.company_name, '') AS journal_company_name,
    coalesce((
      SELECT first(i.mid ORDER BY i.id)
      FROM invoice_payment l JOIN invoice i ON i.id = l.invoice_id
      WHERE l.payment_id = p.id AND i.mid IS NOT NULL
    ), '') AS mid
  FROM payment p
  JOIN ledger_setup j ON j.id = p.journal_id AND j.kind = 'journal' AND j.payment_kind IS NOT NULL
  WHERE p.state = 'posted'
)
GROUP BY journal_id, mid, payment_date, currency, journal_company_name
