WITH named(link, target, id) AS (
  SELECT 'trade_order.journal_id', 'ledger_setup', journal_id FROM trade_order
  UNION ALL SELECT 'trade_order.workflow_id', 'ledger_setup', workflow_id FROM trade_order
  UNION ALL SELECT 'payment.journal_id', 'ledger_setup', journal_id FROM payment
  UNION ALL SELECT 'ledger_setup.sale_partner_id', 'partner', sale_partner_id FROM ledger_setup
  UNION ALL SELECT 'supplier_info.supplier_id', 'partner', supplier_id FROM supplier_info
  UNION ALL SELECT 'trade_order.partner_id', 'partner', partner_id FROM trade_order
  UNION ALL SELECT 'stock_move.partner_id', 'partner', partner_id FROM stock_move
  UNION ALL SELECT 'invoice.partner_id', 'partner', partner_id FROM invoice
  UNION ALL SELECT 'payment.partner_id', 'partner', partner_id FROM payment
  UNION ALL SELECT 'ledger_setup.coupon_product_id', 'product', coupon_product_id FROM ledger_setup
  UNION ALL SELECT 'order_line.product_id', 'product', product_id FROM order_line
  UNION ALL SELECT 'stock_move.product_id', 'product', product_id FROM stock_move
  UNION ALL SELECT 'invoice_line.product_id', 'product', product_id FROM invoice_line
  UNION ALL SELECT 'order_line.order_id', 'trade_order', order_id FROM order_line
  UNION ALL SELECT 'stock_move.order_id', 'trade_order', order_id FROM stock_move
  UNION ALL SELECT 'stock_move.group_sale_id', 'trade_order', group_sale_id FROM stock_move
  UNION ALL SELECT 'stock_move.sale_line_id', 'order_line', sale_line_id FROM stock_move
  UNION ALL SELECT 'stock_move.purchase_line_id', 'order_line', purchase_line_id FROM stock_move
  UNION ALL SELECT 'invoice_line.sale_line_id', 'order_line', sale_line_id FROM invoice_line
  UNION ALL SELECT 'invoice_line.purchase_line_id', 'order_line', purchase_line_id FROM invoice_line
  UNION ALL SELECT 'invoice.refund_invoice_id', 'invoice', refund_invoice_id FROM invoice
  UNION ALL SELECT 'invoice_line.invoice_id', 'invoice', invoice_id FROM invoice_line
  UNION ALL SELECT 'invoice_payment.invoice_id', 'invoice', invoice_id FROM invoice_payment
  UNION ALL SELECT 'invoice_payment.payment_id', 'payment', payment_id FROM invoice_payment
),
existing(target, id) AS (
  SELECT 'ledger_setup', id FROM ledger_setup
  UNION ALL SELECT 'partner', id FROM partner
  UNION ALL SELECT 'product', id FROM product
  UNION ALL SELECT 'trade_order', id FROM trade_order
  UNION ALL SELECT 'order_line', id FROM order_line
  UNION ALL SELECT 'invoice', id FROM invoice
  UNION ALL SELECT 'payment', id FROM payment
)
SELECT
  link,
  count(*) AS row_count,
  count(*) - count(named.id) AS null_rows,
  count(named.id) - count(existing.id) AS dangling_rows,
  min(named.id) FILTER (existing.id IS NULL) AS first_missing_id
FROM named LEFT JOIN existing USING (target, id)
GROUP BY link
