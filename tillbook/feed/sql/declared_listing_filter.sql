SELECT
  r.backend_id, r.entity, r.external_id, r.id AS response_id,
  coalesce(o.is_eligible, true) AS to_import
FROM @sound_records r
LEFT JOIN @sound_orders o ON o.id = r.id
WHERE r.is_last
  AND r.id IN (SELECT response_id FROM @feed_incremental_scan)
  AND CASE r.entity
    WHEN 'item' THEN TRY_CAST(r.doc->>'TEIKA' AS DECIMAL(18, 6)) >= 1000
      AND greatest(r.registered_ts, r.updated_ts) + INTERVAL 9 HOUR >= '2024-12-20'
    WHEN 'order' THEN o.cancel_ts + INTERVAL 9 HOUR >= '2025-01-10'
      OR (r.registered_ts + INTERVAL 9 HOUR >= '2025-01-10' AND o.coupon >= 500)
    ELSE true
  END
