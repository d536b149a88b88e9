SELECT i.id AS invoice_id, s.id AS sale_id, s.name AS sale_name
FROM invoice i
LEFT JOIN invoice named
  ON i.type = 'out_refund'
 AND named.id = (SELECT min(id) FROM invoice WHERE number = i.origin AND number <> '')
LEFT JOIN trade_order s
  ON s.id = (
    SELECT min(id) FROM trade_order
    WHERE kind = 'sale' AND name <> ''
      AND name = CASE i.type WHEN 'out_invoice' THEN i.origin ELSE named.origin END)
