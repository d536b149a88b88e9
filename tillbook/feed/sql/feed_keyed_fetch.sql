SELECT
  run_id,
  external_id,
  count(*) FILTER (listed) AS times_listed,
  count(*) FILTER (NOT listed) AS attempts,
  last(id ORDER BY ingest_ts, id) FILTER (NOT listed AND reason IS NULL) AS response_id,
  CASE
    WHEN times_listed = 0 THEN 'unlisted' WHEN attempts = 0 THEN 'missing'
    WHEN response_id IS NULL THEN 'failed' ELSE 'fetched'
  END AS outcome
FROM (
  SELECT run_id, external_id, id, ingest_ts, reason, false AS listed FROM @checked_records
  UNION ALL
  SELECT run_id, external_id, id, ingest_ts, NULL, true FROM @page_elements
)
WHERE external_id IS NOT NULL
GROUP BY run_id, external_id
