WITH rated AS (
  SELECT * FROM (
    SELECT
      'invoice' AS document_kind, id AS document_id, currency,
      strftime(date_invoice, '%Y-%m') AS month, exchange_rate
    FROM @booked_invoices
    UNION ALL
    SELECT 'payment', id, currency, strftime(payment_date, '%Y-%m'), exchange_rate
    FROM payment
    WHERE state = 'posted'
  )
  WHERE currency <> 'JPY' AND exchange_rate > 0
)
SELECT *
FROM rated
JOIN (
  SELECT currency, month, list_sort(list(exchange_rate))[(count(*) + 1) // 2] AS median_rate
  FROM rated
  GROUP BY ALL
) USING (currency, month)
WHERE abs(exchange_rate - median_rate) > median_rate * 0.1
