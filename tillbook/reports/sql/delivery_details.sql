SELECT
  m.id AS move_id,
  o.name AS order_number,
  coalesce(shop.ref, '') AS shop_code,
  shop.name AS shop_name,
  j.name AS payment_method,
  if(m.direction = 'outgoing', 'P', 'R') AS invoice_flag,
  coalesce(strftime(m.local_day, '%Y/%m/%d'), '') AS date,
  coalesce(p.code, '') AS product_code,
  p.name AS product_name,
  coalesce((
    SELECT first(s.product_code ORDER BY s.supplier_id, s.sequence, s.id) FROM supplier_info s
    WHERE s.template_id = p.template_id AND s.product_code IS NOT NULL
  ), '') AS supplier_product_code,
  m.done_qty AS quantity,
  coalesce(o.unified_number, '') AS unified_number
FROM @done_moves m
JOIN product p ON p.id = m.product_id
JOIN partner shop ON shop.id = m.partner_id
JOIN order_line l ON l.id = m.sale_line_id
JOIN trade_order o ON o.id = l.order_id
JOIN ledger_setup j ON j.id = o.journal_id AND j.kind = 'journal'
WHERE m.picking_id IS NOT NULL AND m.group_id IS NOT NULL AND m.has_done_line
