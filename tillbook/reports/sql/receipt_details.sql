SELECT
  m.id AS move_id,
  sale.id AS sale_id,
  o.name AS order_number,
  coalesce(strftime(o.date_order + INTERVAL 9 HOUR, '%Y/%m/%d'), '') AS purchase_date,
  coalesce(shop.ref, '') AS shop_code,
  coalesce(shop.name, '') AS shop_name,
  coalesce(vendor.ref, '') AS supplier_code,
  vendor.name AS supplier_name,
  if(m.direction = 'incoming', 'P', 'R') AS invoice_flag,
  coalesce(p.code, '') AS product_code,
  coalesce((
    SELECT first(s.product_code ORDER BY s.sequence, s.id) FROM supplier_info s
    WHERE s.template_id = p.template_id AND s.supplier_id = vendor.id
      AND s.product_code IS NOT NULL
  ), '') AS supplier_product_code,
  p.name AS product_name,
  m.done_qty AS quantity
FROM @done_moves m
JOIN product p ON p.id = m.product_id
JOIN partner vendor ON vendor.id = m.partner_id
JOIN order_line l ON l.id = m.purchase_line_id
JOIN trade_order o ON o.id = l.order_id
LEFT JOIN trade_order sale ON sale.kind = 'sale' AND sale.name = o.origin
LEFT JOIN partner shop ON shop.id = sale.partner_id
WHERE m.picking_id IS NOT NULL AND m.group_id IS NOT NULL AND m.has_done_line
