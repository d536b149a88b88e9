SELECT
  backend_id,
  external_id,
  count(*) AS times_listed,
  count(*) FILTER (verdict = 'eligible') AS times_eligible,
  last(verdict ORDER BY ingest_ts, id, slot) AS last_verdict
FROM (
  SELECT
    *,
    CASE
      WHEN coalesce((element->'ORDER_DISP_NO')::VARCHAR, 'null') IN @unset_values
        THEN 'no_display_number'
      WHEN coalesce((element->'SEND_DATE')::VARCHAR, 'null') IN @unset_values THEN 'not_sent'
      WHEN coalesce((element->'FREE_ITEM1')::VARCHAR, 'null') IN @unset_values THEN 'no_free_item'
      WHEN coalesce((element->'IS_TEIKI_HEADER_FLG')::VARCHAR, 'null') NOT IN @unset_values
        THEN 'subscription_header'
      ELSE 'eligible'
    END AS verdict
  FROM @page_elements
  WHERE entity = 'order' AND external_id IS NOT NULL
)
GROUP BY backend_id, external_id
