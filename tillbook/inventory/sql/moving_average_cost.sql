WITH RECURSIVE moves AS MATERIALIZED (
  SELECT
    m.id, m.company, m.product_id,
    if(m.direction = 'incoming', m.done_qty, -m.done_qty) AS change,
    if(m.direction = 'incoming' AND o.currency = 'JPY', l.price_unit::DOUBLE, NULL) AS price,
    row_number() OVER (PARTITION BY m.company, m.product_id ORDER BY m.scheduled_ts, m.id) AS nth
  FROM @done_moves m
  LEFT JOIN order_line l ON l.id = m.purchase_line_id
  LEFT JOIN trade_order o ON o.id = l.order_id
  WHERE m.direction IN ('incoming', 'outgoing') AND m.scheduled_ts IS NOT NULL AND m.done_qty > 0
),
valued AS (
  SELECT id AS move_id, company, product_id, change AS stock_after, price AS average_cost, nth
  FROM moves
  WHERE nth = 1
  UNION ALL
  SELECT
    m.id, m.company, m.product_id, v.stock_after + m.change,
    CASE
      WHEN m.price IS NULL THEN v.average_cost
      WHEN v.stock_after <= 0 OR v.average_cost IS NULL THEN m.price
      ELSE (v.stock_after * v.average_cost + m.change * m.price) / (v.stock_after + m.change)
    END,
    m.nth
  FROM valued v
  JOIN moves m ON m.company = v.company AND m.product_id = v.product_id AND m.nth = v.nth + 1
)
SELECT * EXCLUDE (nth) FROM valued
