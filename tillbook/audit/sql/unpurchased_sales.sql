WITH needed AS (
  SELECT
    s.name AS sale_name, l.product_id, s.id, s.state, l.quantity,
    (
      SELECT sum(CASE direction WHEN 'outgoing' THEN done_qty WHEN 'incoming' THEN -done_qty END)
      FROM @done_moves WHERE sale_line_id = l.id
    ) AS shipped
  FROM trade_order s
  JOIN order_line l ON l.order_id = s.id AND l.quantity > 0
  JOIN product p ON p.id = l.product_id AND list_has_all(p.routes, ['Buy', 'Make To Order'])
  JOIN @product_vendors v ON v.product_id = p.id
  WHERE s.kind = 'sale' AND NOT s.is_cancelled
    AND (s.state IN ('sale', 'done') OR s.state = 'draft' AND s.workflow_id IN (
      SELECT id FROM ledger_setup WHERE kind = 'workflow' AND name = 'Storefront Sale Automatic'))
)
FROM (
  SELECT
    sale_name, product_id,
    min(id) AS sale_id,
    bool_and(state = 'draft') AS all_draft,
    sum(quantity)::DECIMAL(28, 3) AS needed_qty,
    (
      SELECT coalesce(sum(l.quantity), 0)
      FROM order_line l JOIN trade_order o ON o.id = l.order_id
      WHERE o.kind = 'purchase' AND o.state <> 'cancel'
        AND o.origin = sale_name AND l.product_id = needed.product_id
    )::DECIMAL(28, 3) AS purchased_qty,
    coalesce(sum(shipped), 0)::DECIMAL(28, 3) AS shipped_qty
  FROM needed
  GROUP BY sale_name, product_id
)
WHERE needed_qty > purchased_qty
