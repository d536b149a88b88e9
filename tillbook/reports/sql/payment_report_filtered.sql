WITH settled AS @settlement_rows,
seeds AS (
  SELECT * FROM settled
  WHERE payment_flag = 'P' AND raw.company = 'JP01' AND raw.type IN ('out_invoice', 'out_refund')
    AND raw.sale_id IN (SELECT id FROM trade_order WHERE state = 'sale')
    AND raw.payer_id IN (SELECT id FROM partner WHERE company_type = 'company')
),
selected AS (
  SELECT * FROM settled
  WHERE raw.payment_kind IS NOT NULL AND payment_id IN (
    SELECT payment_id FROM seeds
    UNION
    SELECT payment_id FROM invoice_payment JOIN invoice ON id = invoice_id
    WHERE refund_invoice_id IN (SELECT invoice_id FROM seeds))
)
SELECT * FROM @payment_report_rows
