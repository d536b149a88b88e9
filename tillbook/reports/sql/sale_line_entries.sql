SELECT l.sale_line_id AS line_id, 'P' AS invoice_flag, l.id AS invoice_line_id, i.state
FROM invoice_line l
JOIN invoice i ON i.id = l.invoice_id AND i.type = 'out_invoice'
WHERE l.sale_line_id IS NOT NULL
UNION ALL
SELECT l.sale_line_id, 'R', credited.id, refund.state
FROM invoice_line l
JOIN invoice refund ON refund.refund_invoice_id = l.invoice_id AND refund.type = 'out_refund'
JOIN invoice_line credited ON credited.invoice_id = refund.id AND credited.product_id = l.product_id
WHERE l.sale_line_id IS NOT NULL
