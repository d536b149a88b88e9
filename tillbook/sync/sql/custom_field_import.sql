WITH fields AS (
  SELECT
    backend_id, entity, external_id, 'V-' || (doc->>'TORIHIKISAKI_CD') AS ref,
    NULL::BIGINT AS payment_code, NULL::DECIMAL(38, 9) AS margin, NULL::DECIMAL(18, 6) AS list_price
  FROM @sound_records
  WHERE entity = 'supplier' AND is_last
  UNION ALL
  SELECT backend_id, entity, external_id, NULL, NULL, list_price::DECIMAL(38, 9) - cost, list_price
  FROM @sound_items
  WHERE is_last
  UNION ALL
  SELECT
    backend_id, entity, external_id, NULL, TRY_CAST(doc->>'KESSAI_ID' AS BIGINT),
    coalesce(list_sum([l.quantity * (l.price_unit::DECIMAL(20, 6) - l.cost) FOR l IN lines]), 0),
    NULL
  FROM @first_eligible_orders
)
SELECT
  backend_id, entity, external_id, action, ref, payment_code, margin,
  if(action = 'updated', NULL, list_price) AS launch_price
FROM @storefront_sync
JOIN fields USING (backend_id, entity, external_id)
WHERE action IN ('created', 'adopted', 'updated', 'imported')
