WITH answers AS (FROM @sound_records WHERE is_last),
items AS (
  FROM (
    SELECT backend_id, item_number AS external_id, count(DISTINCT l.external_id) AS needed_by
    FROM @resolved_lines l
    WHERE sale_id IS NULL AND item_number <> '0'
    GROUP BY backend_id, item_number
  )
  LEFT JOIN @product_import USING (backend_id, external_id)
),
visited AS (
  SELECT backend_id, 'item' AS entity, external_id, needed_by, action AS item_action, product_id
  FROM items
  UNION ALL
  SELECT backend_id, 'supplier', source_supplier_id, count(*), NULL, NULL FROM items
  WHERE action <> 'skipped' AND source_supplier_id <> '0'
  GROUP BY backend_id, source_supplier_id
)
SELECT
  v.backend_id, v.entity, v.external_id, a.id AS response_id,
  CASE
    WHEN a.id IS NULL THEN 'unavailable' WHEN v.entity = 'item' THEN item_action
    WHEN b.ledger_id IS NULL THEN 'created' ELSE 'updated'
  END AS action,
  coalesce(b.ledger_id, v.product_id) AS ledger_id,
  needed_by,
  if(action IN ('unavailable', 'skipped'), coalesce(product.sync_ts, partner.sync_ts), a.ingest_ts)
    AS sync_ts
FROM visited v
LEFT JOIN answers a USING (backend_id, entity, external_id)
LEFT JOIN @bound_keys b USING (backend_id, entity, external_id)
LEFT JOIN product ON v.entity = 'item' AND product.id = b.ledger_id
LEFT JOIN partner ON v.entity = 'supplier' AND partner.id = b.ledger_id
