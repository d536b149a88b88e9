WITH blocked AS (
  SELECT l.backend_id, l.external_id
  FROM @resolved_lines l
  ANTI JOIN @sound_items i ON i.backend_id = l.backend_id AND i.external_id = l.item_number
  WHERE l.product_id IS NULL
)
SELECT
  backend_id, external_id, o.name, shop.sale_partner_id AS partner_id, journal_id,
  (
    SELECT min(id) FROM ledger_setup WHERE kind = 'workflow' AND name = 'Storefront Sale Automatic'
  ) AS workflow_id,
  send_ts, registered_ts::DATE AS created_on, cancel_ts, cancel_ts IS NOT NULL AS is_cancelled,
  len(lines) AS line_count,
  coalesce(list_sum([l.quantity::DECIMAL(20, 3) * l.price_unit FOR l IN lines]), 0)::DECIMAL(38, 9)
    AS goods_amount
FROM @first_eligible_orders o
ANTI JOIN blocked USING (backend_id, external_id)
LEFT JOIN ledger_setup shop ON shop.id = o.backend_id AND shop.kind = 'backend'
WHERE sale_id IS NULL
