SELECT * EXCLUDE (since)
FROM (
  SELECT
    r.id AS response_id, r.backend_id, r.entity, r.external_id, r.registered_ts, r.updated_ts,
    date_trunc('second', CASE r.entity
      WHEN 'item' THEN b.last_fetch_product_ts WHEN 'order' THEN b.last_fetch_order_ts
    END) - INTERVAL 24 HOUR AS since
  FROM @sound_records r
  LEFT JOIN ledger_setup b ON b.id = r.backend_id AND b.kind = 'backend'
)
WHERE since IS NULL OR registered_ts >= since OR updated_ts >= since
