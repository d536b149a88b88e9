WITH fed AS (
  SELECT
    backend_id, entity, external_id,
    if(entity = 'supplier', doc->>'TORIHIKISAKI_NAME', NULL) AS name
  FROM @sound_records
  WHERE entity <> 'order' AND is_last
  UNION ALL
  SELECT backend_id, 'order', external_id, name FROM @order_import
)
SELECT
  k.backend_id, k.entity, k.external_id, k.ledger_id IS NULL AS is_new, k.name,
  coalesce(s.is_cancelled, false) OR o.cancel_ts IS NOT NULL AS is_cancelled
FROM (FROM fed FULL JOIN @bound_keys USING (backend_id, entity, external_id)) k
LEFT JOIN @first_eligible_orders o USING (backend_id, entity, external_id)
LEFT JOIN trade_order s ON k.entity = 'order' AND s.id = k.ledger_id
