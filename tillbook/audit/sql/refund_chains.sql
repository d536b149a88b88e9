WITH RECURSIVE tree AS (
  SELECT id, id AS root_id, 0 AS depth FROM invoice i
  WHERE NOT EXISTS (FROM invoice WHERE id = i.refund_invoice_id)
  UNION ALL
  SELECT i.id, root_id, depth + 1 FROM tree JOIN invoice i ON i.refund_invoice_id = tree.id
),
families AS (
  SELECT
    root_id,
    count(*) AS family_size,
    coalesce(sum(if(type IN ('out_refund', 'in_refund'), -amount_total, amount_total)), 0)
      ::DECIMAL(28, 2) AS family_net
  FROM tree LEFT JOIN @booked_invoices USING (id)
  GROUP BY root_id
)
SELECT id AS invoice_id, root_id, depth, family_size, family_net
FROM invoice LEFT JOIN tree USING (id) LEFT JOIN families USING (root_id)
