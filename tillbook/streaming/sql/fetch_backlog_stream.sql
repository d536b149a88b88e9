WITH asks AS (
  SELECT backend_id, entity, external_id, ingest_ts, id, false AS is_listed
  FROM @checked_records
  WHERE reason IS NOT NULL
  UNION ALL
  SELECT backend_id, entity, external_id, ingest_ts, id, true
  FROM @page_elements
  WHERE external_id IS NOT NULL AND (entity <> 'order' OR (
    coalesce((element->'ORDER_DISP_NO')::VARCHAR, 'null') NOT IN @unset_values
    AND coalesce((element->'SEND_DATE')::VARCHAR, 'null') NOT IN @unset_values
    AND coalesce((element->'FREE_ITEM1')::VARCHAR, 'null') NOT IN @unset_values
    AND coalesce((element->'IS_TEIKI_HEADER_FLG')::VARCHAR, 'null') IN @unset_values))
),
open_asks AS (
  FROM asks a
  ANTI JOIN @sound_records r
    ON r.backend_id = a.backend_id AND r.entity = a.entity AND r.external_id = a.external_id
    AND (r.ingest_ts, r.id) > (a.ingest_ts, a.id)
)
SELECT
  backend_id, entity, external_id,
  coalesce(max(needed_by), 0) AS needed_by,
  count(*) FILTER (NOT is_listed) AS failed_attempts,
  count(*) FILTER (is_listed) AS times_listed,
  min(ingest_ts) AS waiting_since
FROM open_asks
FULL JOIN (FROM @missing_dependencies WHERE NOT available) USING (backend_id, entity, external_id)
GROUP BY ALL
