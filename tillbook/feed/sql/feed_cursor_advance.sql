WITH polls AS (
  SELECT DISTINCT
    run_id, backend_id, entity,
    min(ingest_ts) OVER (PARTITION BY run_id) AS started_ts,
    run_id IN (SELECT run_id FROM @walked_pages WHERE size < 100) AS is_complete
  FROM feed_response
  WHERE page IS NOT NULL AND entity IN ('supplier', 'item', 'order')
),
cursors AS (
  SELECT
    id AS backend_id,
    unnest(['item', 'order']) AS entity,
    unnest([last_fetch_product_ts, last_fetch_order_ts]) AS old_cursor_ts
  FROM ledger_setup
  WHERE kind = 'backend'
)
SELECT
  backend_id, entity, old_cursor_ts,
  greatest(old_cursor_ts, max(started_ts) FILTER (is_complete)) AS new_cursor_ts,
  last(run_id ORDER BY started_ts, run_id) FILTER (is_complete) AS run_id,
  count(*) FILTER (is_complete) AS complete_polls,
  count(*) FILTER (NOT is_complete) AS incomplete_polls
FROM cursors LEFT JOIN polls USING (backend_id, entity)
GROUP BY backend_id, entity, old_cursor_ts
