SELECT
  r.backend_id, r.entity, date_trunc('hour', r.ingest_ts) AS window_start,
  count(*) AS response_count,
  count(r.page) FILTER (r.entity IN ('supplier', 'item', 'order')) AS page_count,
  count(c.id) AS record_count,
  count(*) FILTER (r.http_status <> 200) AS http_errors,
  count(c.reason) FILTER (r.http_status = 200) AS unsound_records,
  coalesce(sum(strlen(r.body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM feed_response) r
LEFT JOIN @checked_records c ON c.id = r.id
GROUP BY ALL
