-- Sound records, numbered in fetch order per key.
SELECT
  *,
  row_number() OVER (PARTITION BY backend_id, entity, external_id ORDER BY ingest_ts, id) AS nth,
  nth = count(*) OVER (PARTITION BY backend_id, entity, external_id) AS is_last,
  if(entity = 'supplier', NULL, TRY_CAST(doc->>'REGIST_DATE' AS TIMESTAMP) - INTERVAL 9 HOUR)
    AS registered_ts,
  if(entity = 'supplier', NULL, TRY_CAST(doc->>'UPDATE_DATE' AS TIMESTAMP) - INTERVAL 9 HOUR)
    AS updated_ts
FROM @checked_records
WHERE reason IS NULL
