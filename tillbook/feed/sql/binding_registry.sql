WITH bound AS (
  SELECT
    backend_id, entity, external_id, min(id) AS ledger_id, first(sync_ts ORDER BY id) AS sync_ts,
    count(*) AS claimants
  FROM (
    SELECT 'supplier' AS entity, backend_id, external_id, id, sync_ts FROM partner
    UNION ALL
    SELECT 'item', backend_id, external_id, id, sync_ts FROM product
    UNION ALL
    SELECT 'order', backend_id, external_id, id, NULL FROM trade_order WHERE kind = 'sale'
  )
  WHERE backend_id IS NOT NULL AND external_id IS NOT NULL
  GROUP BY ALL
),
mentioned AS (
  SELECT backend_id, entity, external_id, count(*) AS mentions, max(ingest_ts) AS last_mentioned_ts
  FROM (
    SELECT backend_id, entity, external_id, ingest_ts FROM @sound_records
    UNION ALL
    SELECT backend_id, 'item', line.item_number, ingest_ts
    FROM (SELECT backend_id, ingest_ts, unnest(lines) AS line FROM @sound_orders)
    WHERE line.item_number <> '0'
    UNION ALL
    SELECT backend_id, 'supplier', source_supplier_id, ingest_ts FROM @sound_items
    WHERE source_supplier_id <> '0'
  )
  GROUP BY ALL
)
SELECT
  backend_id, entity, external_id, ledger_id, sync_ts, coalesce(claimants, 0) AS claimants,
  coalesce(mentions, 0) AS mentions, last_mentioned_ts
FROM bound FULL JOIN mentioned USING (backend_id, entity, external_id)
