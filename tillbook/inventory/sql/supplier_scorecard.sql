WITH lines AS (
  SELECT
    p.partner_id AS supplier_id, p.id AS purchase_id, l.id, l.product_id,
    bool_or(m.direction = 'incoming' AND m.local_day <= (l.date_planned + INTERVAL 9 HOUR)::DATE)
      AS on_time,
    sum(if(m.direction = 'incoming', m.done_qty, 0)) AS received,
    sum(if(m.direction = 'outgoing', m.done_qty, 0)) AS returned
  FROM trade_order p
  JOIN order_line l ON l.order_id = p.id
  LEFT JOIN @done_moves m ON m.purchase_line_id = l.id
  WHERE p.kind = 'purchase' AND p.state IN ('purchase', 'done')
  GROUP BY ALL
),
worst AS (
  SELECT supplier_id, list(product_id ORDER BY returned DESC, product_id) AS products
  FROM (SELECT supplier_id, product_id, sum(returned) AS returned FROM lines GROUP BY ALL)
  WHERE returned > 0
  GROUP BY supplier_id
)
SELECT
  supplier_id,
  count(DISTINCT purchase_id) AS purchase_count,
  count(*) AS line_count,
  count(*) FILTER (on_time) AS on_time_lines,
  sum(received)::DECIMAL(28, 3) AS received_qty,
  sum(returned)::DECIMAL(28, 3) AS returned_qty,
  products[1] AS worst_product_id,
  products[2] AS second_product_id
FROM lines LEFT JOIN worst USING (supplier_id)
GROUP BY ALL
