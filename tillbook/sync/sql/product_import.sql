WITH decided AS (
  SELECT
    i.*,
    coalesce(p.id, (SELECT min(id) FROM product WHERE code = i.code)) AS product_id,
    CASE
      WHEN i.updated_ts < p.sync_ts THEN 'skipped'
      WHEN p.id IS NOT NULL THEN 'updated'
      WHEN i.code IN (SELECT code FROM product) THEN 'adopted'
      ELSE 'created'
    END AS action
  FROM @sound_items i
  LEFT JOIN @bound_keys b USING (backend_id, entity, external_id)
  LEFT JOIN product p ON p.id = b.ledger_id
  WHERE is_last
)
SELECT
  backend_id, external_id, action, product_id, name, code, list_price, cost, source_supplier_id,
  ingest_ts AS sync_ts, registered_ts::DATE AS created_on, updated_ts::DATE AS updated_on
FROM decided
WHERE action <> 'skipped'
UNION ALL
SELECT
  d.backend_id, d.external_id, action, p.id, p.name, p.code, p.list_price, p.cost,
  p.source_supplier_id, p.sync_ts, NULL, NULL
FROM decided d
JOIN product p ON p.id = d.product_id
WHERE action = 'skipped'
