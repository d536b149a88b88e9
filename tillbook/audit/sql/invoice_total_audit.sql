SELECT
  i.id AS invoice_id,
  count(l.id) AS line_count,
  coalesce(sum(l.price_total), 0)::DECIMAL(28, 2) AS lines_total,
  (i.amount_total - lines_total)::DECIMAL(28, 2) AS difference,
  count(l.id) FILTER (coalesce(l.currency, 'JPY') <> i.currency) AS other_currency_lines
FROM invoice i
LEFT JOIN invoice_line l ON l.invoice_id = i.id
WHERE i.state <> 'cancel'
GROUP BY i.id, i.amount_total
HAVING line_count = 0 OR difference <> 0 OR other_currency_lines > 0
