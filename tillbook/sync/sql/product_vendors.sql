SELECT p.id AS product_id, min(v.id) AS vendor_id
FROM product p
JOIN partner v ON v.is_supplier AND v.external_id = p.source_supplier_id AND v.external_id <> '0'
GROUP BY p.id
