WITH cancelled AS (FROM trade_order WHERE kind = 'sale' AND is_cancelled)
SELECT
  l.id AS source_line_id, i.id AS refund_invoice_id, replace(i.type, 'invoice', 'refund') AS type,
  i.number AS origin, DATE '2025-02-01' AS date_invoice, i.partner_id, i.currency, i.amount_total,
  l.product_id, l.quantity, l.price_subtotal, l.price_total
FROM invoice i
JOIN invoice_line l ON l.invoice_id = i.id
WHERE i.id IN (SELECT source_id FROM @reversible_documents WHERE action LIKE '%credit')
