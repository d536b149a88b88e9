WITH fed AS (
  SELECT * FROM @sound_items JOIN @bound_keys USING (backend_id, entity, external_id) WHERE is_last
)
SELECT
  p.id AS product_id, true AS rewritten, p.template_id, p.uom, i.name, i.code, i.list_price, i.cost,
  i.source_supplier_id, i.ingest_ts AS sync_ts, 'delivery' AS invoice_policy,
  if(
    list_has_all(
      (SELECT list(name) FROM ledger_setup WHERE kind = 'route'), ['Buy', 'Make To Order']),
    'Buy,Make To Order',
    if(p.routes IS NULL, NULL, coalesce(array_to_string(p.routes, ','), ''))) AS route_names
FROM product p
JOIN fed i ON i.ledger_id = p.id
UNION ALL
SELECT
  id, false, template_id, uom, name, code, list_price, cost, source_supplier_id, sync_ts,
  invoice_policy, if(routes IS NULL, NULL, coalesce(array_to_string(routes, ','), ''))
FROM product
ANTI JOIN fed ON fed.ledger_id = product.id
