SELECT
  l.id AS sale_line_id, s.id AS sale_id, v.vendor_id, 'P_' || s.name AS purchase_name,
  s.name AS origin, s.send_ts AS date_planned,
  row_number() OVER (PARTITION BY s.id, v.vendor_id ORDER BY l.id) AS line_no,
  l.product_id, l.quantity, coalesce(l.cost, 0) AS price_unit
FROM trade_order s
JOIN order_line l ON l.order_id = s.id AND l.quantity > 0
JOIN product p ON p.id = l.product_id AND list_has_all(p.routes, ['Buy', 'Make To Order'])
JOIN @product_vendors v ON v.product_id = p.id
WHERE s.kind = 'sale' AND s.state = 'draft' AND s.backend_id IS NOT NULL
