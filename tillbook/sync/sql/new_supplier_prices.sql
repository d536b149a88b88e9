SELECT v.vendor_id AS supplier_id, p.template_id, l.cost AS price, count(*) AS line_count
FROM @resolved_lines l
JOIN @product_vendors v USING (product_id)
JOIN product p ON p.id = l.product_id
WHERE l.sale_id IS NULL AND NOT EXISTS (
  SELECT 1 FROM supplier_info s
  WHERE s.supplier_id = v.vendor_id AND s.template_id = p.template_id
    AND s.price IS NOT DISTINCT FROM l.cost)
GROUP BY ALL
