WITH feed AS (
  SELECT
    backend_id, external_id,
    coalesce(list_sum([line.quantity FOR line IN lines]), 0)::DECIMAL(28, 3) AS feed_quantity,
    cancel_ts IS NOT NULL AS feed_cancelled
  FROM @sound_orders
  WHERE is_eligible
  QUALIFY nth = max(nth) OVER (PARTITION BY backend_id, external_id)
),
books AS (
  SELECT
    s.backend_id, s.external_id, s.id AS sale_id, s.is_cancelled AS ledger_cancelled,
    (
      SELECT coalesce(sum(l.quantity), 0) FROM order_line l
      WHERE l.order_id = s.id AND l.product_id IS DISTINCT FROM shop.coupon_product_id
    )::DECIMAL(28, 3) AS ledger_quantity
  FROM @bound_keys b
  JOIN trade_order s ON b.entity = 'order' AND s.id = b.ledger_id
  LEFT JOIN ledger_setup shop ON shop.id = s.backend_id AND shop.kind = 'backend'
)
SELECT
  backend_id, external_id, sale_id, feed_quantity, ledger_quantity, feed_cancelled,
  ledger_cancelled,
  CASE
    WHEN sale_id IS NULL THEN 'not_in_ledger'
    WHEN feed_quantity IS NULL THEN 'not_in_feed'
    WHEN feed_cancelled <> ledger_cancelled THEN 'cancel_differs'
    WHEN feed_quantity <> ledger_quantity THEN 'quantity_differs'
    ELSE 'same'
  END AS finding
FROM feed FULL JOIN books USING (backend_id, external_id)
