-- Each order's first eligible record, its first cancellation, and the sale it is bound to.
SELECT
  o.* EXCLUDE (cancel_ts),
  first(cancel_ts IGNORE NULLS) OVER (
    fetches ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cancel_ts,
  (
    SELECT min(s.id) FROM trade_order s
    WHERE s.kind = 'sale' AND s.backend_id = o.backend_id AND s.external_id = o.external_id
  ) AS sale_id
FROM @sound_orders o
WHERE is_eligible
WINDOW fetches AS (PARTITION BY backend_id, external_id ORDER BY nth)
QUALIFY row_number() OVER fetches = 1
