SELECT
  run_id,
  first(backend_id ORDER BY ingest_ts, backend_id, entity) AS backend_id,
  first(entity ORDER BY ingest_ts, backend_id, entity) AS entity,
  min(ingest_ts) AS started_ts,
  count(DISTINCT page) FILTER (page >= 1 AND id IN (SELECT id FROM @readable_pages))
    AS readable_pages
FROM feed_response
WHERE page IS NOT NULL AND entity IN ('supplier', 'item', 'order')
  AND run_id NOT IN (SELECT run_id FROM @walked_pages WHERE size < 100)
GROUP BY run_id
