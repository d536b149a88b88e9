SELECT
  l.purchase_line_id AS line_id,
  if(i.type = 'in_invoice', 'P', 'R') AS invoice_flag,
  l.id AS invoice_line_id,
  i.state
FROM invoice_line l
JOIN invoice i ON i.id = l.invoice_id AND i.type IN ('in_invoice', 'in_refund')
WHERE l.purchase_line_id IS NOT NULL
