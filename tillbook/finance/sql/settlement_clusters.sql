WITH RECURSIVE links AS MATERIALIZED (
  SELECT invoice_id, id AS payment_id FROM @posted_links
  WHERE invoice_id IN (SELECT id FROM invoice)
),
labels(invoice_id, cluster_id) USING KEY (invoice_id) AS (
  SELECT DISTINCT invoice_id, invoice_id FROM links
  UNION ALL
  SELECT b.invoice_id, min(changed.cluster_id)
  FROM labels changed
  JOIN links a USING (invoice_id)
  JOIN links b USING (payment_id)
  JOIN recurring.labels known ON known.invoice_id = b.invoice_id
  WHERE changed.cluster_id < known.cluster_id
  GROUP BY b.invoice_id
)
SELECT
  cluster_id,
  count(billed) AS invoice_count,
  count(settled) AS payment_count,
  count(DISTINCT currency) AS currency_count,
  sum(billed)::DECIMAL(28, 2) AS invoiced,
  sum(settled)::DECIMAL(28, 2) AS paid,
  (invoiced - paid)::DECIMAL(28, 2) AS imbalance
FROM (
  SELECT
    cluster_id, currency,
    if(type IN ('out_invoice', 'in_refund'), amount_total, -amount_total) AS billed, NULL AS settled
  FROM labels JOIN invoice ON id = invoice_id
  UNION ALL
  SELECT cluster_id, currency, NULL, if(payment_type = 'inbound', amount, -amount)
  FROM (SELECT DISTINCT cluster_id, payment_id FROM labels JOIN links USING (invoice_id))
  JOIN payment ON id = payment_id
)
GROUP BY cluster_id
