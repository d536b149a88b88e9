SELECT
  l.backend_id, l.external_id, l.line_no, l.line_number, l.name, l.quantity, l.price_unit, l.cost,
  l.product_id, p.uom, l.sale_id,
  bool_and(p.id IS NOT NULL) OVER (PARTITION BY l.backend_id, l.external_id) AS all_bound
FROM @resolved_lines l
LEFT JOIN product p ON p.id = l.product_id
