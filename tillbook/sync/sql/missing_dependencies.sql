WITH items AS (
  SELECT
    backend_id, 'item' AS entity, item_number AS external_id,
    count(DISTINCT l.external_id) AS needed_by
  FROM @resolved_lines l
  WHERE sale_id IS NULL AND product_id IS NULL AND item_number <> '0'
  GROUP BY backend_id, item_number
),
suppliers AS (
  SELECT backend_id, 'supplier' AS entity, source_supplier_id AS external_id, count(*) AS needed_by
  FROM items JOIN @sound_items USING (backend_id, entity, external_id)
  WHERE is_last AND source_supplier_id <> '0'
  GROUP BY backend_id, source_supplier_id
)
SELECT needed.*, r.id IS NOT NULL AS available
FROM (
  FROM items
  UNION ALL
  FROM suppliers ANTI JOIN @bound_keys USING (backend_id, entity, external_id)
) needed
LEFT JOIN (FROM @sound_records WHERE is_last) r USING (backend_id, entity, external_id)
