SELECT * FROM (
  SELECT
    m.id AS move_id,
    CASE
      WHEN m.picking_id IS NULL THEN 'no_picking'
      WHEN m.group_id IS NULL THEN 'no_group'
      WHEN NOT m.has_done_line THEN 'no_done_line'
      WHEN NOT EXISTS (FROM product WHERE id = m.product_id) THEN 'no_product'
      WHEN NOT EXISTS (FROM partner WHERE id = m.partner_id) THEN 'no_partner'
      WHEN o.id IS NULL THEN 'no_order'
      WHEN NOT EXISTS (FROM ledger_setup WHERE id = o.journal_id AND kind = 'journal')
        THEN 'no_journal'
      WHEN NOT EXISTS (
        FROM stock_move WHERE group_id = m.group_id AND state = 'done' AND group_sale_id IS NOT NULL
      ) THEN 'no_sale_group'
    END AS reason,
    m.done_qty AS quantity
  FROM @done_moves m
  LEFT JOIN order_line l ON l.id = m.sale_line_id
  LEFT JOIN trade_order o ON o.id = l.order_id
  WHERE m.sale_line_id IS NOT NULL
)
WHERE reason IS NOT NULL
