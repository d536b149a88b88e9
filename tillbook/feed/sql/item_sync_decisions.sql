WITH RECURSIVE items AS MATERIALIZED @sound_items,
replay AS (
  SELECT
    NULL::BIGINT AS response_id, i.backend_id, i.external_id, '' AS action, p.sync_ts,
    0::BIGINT AS nth, p.id IS NOT NULL AS is_bound
  FROM items i
  LEFT JOIN @bound_keys b USING (backend_id, entity, external_id)
  LEFT JOIN product p ON p.id = b.ledger_id
  WHERE i.nth = 1
  UNION ALL
  SELECT
    i.id, i.backend_id, i.external_id,
    CASE
      WHEN NOT r.is_bound THEN 'bind' WHEN i.updated_ts < r.sync_ts THEN 'skip' ELSE 'update'
    END,
    if(i.updated_ts < r.sync_ts, r.sync_ts, i.ingest_ts), i.nth, true
  FROM replay r
  JOIN items i
    ON i.backend_id = r.backend_id AND i.external_id = r.external_id AND i.nth = r.nth + 1
)
SELECT * EXCLUDE (nth, is_bound) FROM replay WHERE nth > 0
