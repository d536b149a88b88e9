SELECT
  *,
  json_extract_string(
    element,
    CASE entity
      WHEN 'supplier' THEN 'TORIHIKISAKI_ID' WHEN 'item' THEN 'ITEM_ID' ELSE 'ORDER_NO'
    END
  ) AS external_id
FROM (
  SELECT
    id, run_id, page, backend_id, entity, ingest_ts,
    unnest(elements) AS element,
    generate_subscripts(elements, 1)::INT AS slot
  FROM @readable_pages
)
