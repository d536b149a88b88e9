WITH fed AS (
  SELECT r.*, b.ledger_id FROM @sound_records r
  LEFT JOIN @bound_keys b USING (backend_id, entity, external_id)
  WHERE entity = 'supplier' AND is_last
)
SELECT
  ledger_id AS partner_id, backend_id, external_id,
  if(ledger_id IS NULL, 'created', 'updated') AS action,
  (doc->>'TORIHIKISAKI_CD') || '_P' AS ref, doc->>'TORIHIKISAKI_NAME' AS name,
  'company' AS company_type, true AS is_supplier, false AS is_customer, ingest_ts AS sync_ts
FROM fed
UNION ALL
SELECT
  id, backend_id, external_id, 'kept', ref, name, company_type, is_supplier, is_customer, sync_ts
FROM partner
ANTI JOIN fed ON fed.ledger_id = partner.id
