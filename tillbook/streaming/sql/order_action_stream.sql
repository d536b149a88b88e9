WITH states AS (
  SELECT
    o.id, o.backend_id, o.external_id, o.nth, o.is_eligible, o.cancel_ts,
    CASE WHEN s.is_cancelled THEN 'cancelled' WHEN s.id IS NULL THEN 'unknown' ELSE 'live' END
      AS booked,
    CASE
      WHEN s.is_cancelled OR bool_or(is_eligible AND o.cancel_ts IS NOT NULL) OVER so_far
        THEN 'cancelled'
      WHEN s.id IS NOT NULL OR bool_or(is_eligible) OVER so_far THEN 'live'
      ELSE 'unknown'
    END AS reached
  FROM @sound_orders o
  LEFT JOIN @bound_keys b USING (backend_id, entity, external_id)
  LEFT JOIN trade_order s ON s.id = b.ledger_id
  WINDOW so_far AS (PARTITION BY o.backend_id, o.external_id ORDER BY nth)
),
steps AS (
  SELECT *, lag(reached, 1, booked) OVER (PARTITION BY backend_id, external_id ORDER BY nth) AS was
  FROM states
)
SELECT
  id AS response_id, backend_id, external_id,
  CASE
    WHEN NOT is_eligible THEN 'ignore' WHEN was = reached THEN 'skip'
    WHEN was = 'unknown' THEN 'import' ELSE 'cancel'
  END AS action,
  reached AS state,
  if(was = reached, NULL, cancel_ts) AS cancel_ts
FROM steps
