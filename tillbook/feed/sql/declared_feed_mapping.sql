SELECT
  backend_id, external_id, name, 'P_' || name AS purchase_name, cancel_ts,
  first(updated_ts) OVER (PARTITION BY backend_id, external_id ORDER BY nth) AS first_updated_ts,
  len(lines) AS child_count,
  coalesce(list_sum([line.quantity FOR line IN lines]), 0)::DECIMAL(28, 3) AS child_quantity
FROM @sound_orders
WHERE (doc->'ORDER_DISP_NO')::VARCHAR NOT IN @unset_values
QUALIFY nth = max(nth) OVER (PARTITION BY backend_id, external_id)
