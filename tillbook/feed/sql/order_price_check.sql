SELECT
  l.backend_id, l.external_id, l.line_no, l.item_number, l.price_unit AS order_price, v.list_price,
  v.updated_ts AS price_since
FROM (
  SELECT backend_id, external_id, registered_ts, unnest(lines, recursive := true)
  FROM @sound_orders
  WHERE is_last
) l
JOIN @item_versions v
  ON v.backend_id = l.backend_id AND v.external_id = l.item_number
 AND v.updated_ts <= l.registered_ts
QUALIFY v.updated_ts = max(v.updated_ts) OVER (PARTITION BY l.backend_id, l.external_id, l.line_no)
  AND l.price_unit <> v.list_price
