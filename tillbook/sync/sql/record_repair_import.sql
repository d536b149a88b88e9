WITH bound AS @bound_keys,
answers AS (FROM @sound_records WHERE is_last),
requested AS (
  SELECT DISTINCT backend_id, entity, external_id FROM @checked_records WHERE reason IS NOT NULL
),
orders AS (
  FROM @sound_orders SEMI JOIN requested USING (backend_id, entity, external_id) WHERE is_last
),
lines AS (
  SELECT id, backend_id, 'item' AS entity, unnest(lines).item_number AS external_id
  FROM orders ANTI JOIN bound USING (backend_id, entity, external_id)
),
unbound_lines AS (FROM lines ANTI JOIN bound USING (backend_id, entity, external_id)),
with_items AS (
  FROM requested
  UNION
  SELECT backend_id, entity, external_id FROM unbound_lines WHERE external_id <> '0'
),
suppliers AS (
  SELECT backend_id, 'supplier' AS entity, source_supplier_id AS external_id
  FROM @sound_items SEMI JOIN with_items USING (backend_id, entity, external_id)
  WHERE is_last AND source_supplier_id <> '0'
),
matched AS (
  SELECT
    backend_id, entity, external_id, a.id, b.ledger_id,
    (SELECT min(p.id) FROM product p WHERE entity = 'item' AND p.code = (a.doc->>'ITEM_CD'))
      AS namesake_id
  FROM (
    FROM with_items
    UNION
    FROM suppliers ANTI JOIN bound USING (backend_id, entity, external_id)
  )
  LEFT JOIN answers a USING (backend_id, entity, external_id)
  LEFT JOIN bound b USING (backend_id, entity, external_id)
)
SELECT
  m.backend_id, m.entity, m.external_id,
  r.entity IS NOT NULL AS requested,
  m.id AS response_id,
  CASE
    WHEN m.id IS NULL THEN 'unavailable'
    WHEN m.entity <> 'order' AND m.ledger_id IS NOT NULL THEN 'updated'
    WHEN m.entity <> 'order' THEN if(namesake_id IS NULL, 'created', 'adopted')
    WHEN o.cancel_ts IS NOT NULL AND NOT s.is_cancelled THEN 'cancelled'
    WHEN m.ledger_id IS NOT NULL THEN 'skipped'
    WHEN o.name NOT IN ('', '0000-00-00 00:00:00') AND m.id NOT IN (
      SELECT id FROM unbound_lines ANTI JOIN answers USING (backend_id, entity, external_id)
    ) THEN 'imported'
    ELSE 'rejected'
  END AS action,
  coalesce(m.ledger_id, namesake_id) AS ledger_id
FROM matched m
LEFT JOIN requested r USING (backend_id, entity, external_id)
LEFT JOIN orders o ON o.id = m.id
LEFT JOIN trade_order s ON s.id = m.ledger_id
