SELECT
  backend_id,
  external_id,
  CASE
    WHEN o.id IS NULL THEN 'waiting'
    WHEN TRY_CAST(o.doc->>'CANCEL_DATE' AS TIMESTAMP) IS NOT NULL THEN 'born_cancelled'
    WHEN o.cancel_ts IS NOT NULL THEN 'cancelled'
    ELSE 'live'
  END AS status,
  o.name,
  if(o.id IS NULL, NULL, coalesce(list_sum([line.quantity FOR line IN o.lines]), 0))
    ::DECIMAL(28, 3) AS quantity,
  o.cancel_ts
FROM (SELECT DISTINCT backend_id, external_id FROM @sound_orders)
LEFT JOIN @first_eligible_orders o USING (backend_id, external_id)
