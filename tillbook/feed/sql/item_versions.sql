SELECT backend_id, external_id, updated_ts, list_price, cost
FROM @sound_items
WHERE updated_ts IS NOT NULL
QUALIFY nth = max(nth) OVER (PARTITION BY backend_id, external_id, updated_ts)
