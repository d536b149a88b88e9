WITH cancelled AS MATERIALIZED (
  SELECT s.id, s.name, o.cancel_ts
  FROM @first_eligible_orders o
  JOIN trade_order s ON s.id = o.sale_id
  WHERE o.cancel_ts IS NOT NULL AND NOT s.is_cancelled
)
SELECT id AS sale_id, 'flag' AS action, id AS source_id, cancel_ts FROM cancelled
UNION
SELECT sale_id, action, source_id, cancel_ts
FROM @reversible_documents JOIN cancelled ON cancelled.id = sale_id
