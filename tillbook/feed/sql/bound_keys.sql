SELECT backend_id, entity, external_id, min(id) AS ledger_id
FROM (
  SELECT 'supplier' AS entity, backend_id, external_id, id FROM partner
  UNION ALL
  SELECT 'item', backend_id, external_id, id FROM product
  UNION ALL
  SELECT 'order', backend_id, external_id, id FROM trade_order WHERE kind = 'sale'
)
WHERE backend_id IS NOT NULL AND external_id IS NOT NULL
GROUP BY ALL
