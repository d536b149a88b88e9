SELECT
  backend_id, external_id, id AS response_id, name, code, list_price, cost, source_supplier_id,
  updated_ts, ingest_ts AS sync_ts
FROM @sound_items
WHERE is_last
