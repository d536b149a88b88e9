WITH settled AS @settlement_rows,
seeds AS (
  SELECT * FROM settled
  WHERE payment_flag = 'P' AND raw.paid_on BETWEEN '2024-04-01' AND '2024-09-30'
    AND raw.company = 'JP01' AND raw.type IN ('out_invoice', 'out_refund')
),
selected AS (
  SELECT * FROM settled
  WHERE payment_id IN (
    SELECT payment_id FROM seeds
    UNION
    SELECT payment_id FROM invoice_payment JOIN invoice ON id = invoice_id
    WHERE refund_invoice_id IN (SELECT invoice_id FROM seeds))
)
SELECT * FROM @payment_report_rows
