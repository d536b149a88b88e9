-- The lines of each order's first eligible record with the product they are bound to.
SELECT l.*, b.ledger_id AS product_id
FROM (
  SELECT backend_id, external_id, sale_id, unnest(lines, recursive := true)
  FROM @first_eligible_orders
) l
LEFT JOIN @bound_keys b
  ON b.entity = 'item' AND b.backend_id = l.backend_id AND b.external_id = l.item_number
