SELECT
  table_name,
  coalesce(strftime(day, '%Y-%m'), '') AS month,
  count(*) AS row_count,
  coalesce(sum(amount), 0)::DECIMAL(28, 3) AS control_total
FROM (
  SELECT 'invoice' AS table_name, date_invoice AS day, amount_total AS amount FROM invoice
  UNION ALL SELECT 'invoice_line', NULL, price_total FROM invoice_line
  UNION ALL SELECT 'payment', payment_date, amount FROM payment
  UNION ALL SELECT 'trade_order', date_order + INTERVAL 9 HOUR, 0 FROM trade_order
  UNION ALL SELECT 'order_line', NULL, quantity FROM order_line
  UNION ALL
  SELECT
    'stock_move',
    scheduled_ts + INTERVAL 9 HOUR,
    list_sum([line.qty_done FOR line IN move_lines IF line.state = 'done'])
  FROM stock_move
  UNION ALL SELECT 'ledger_setup', NULL, 0 FROM ledger_setup
  UNION ALL SELECT 'partner', NULL, 0 FROM partner
  UNION ALL SELECT 'product', NULL, 0 FROM product
  UNION ALL SELECT 'supplier_info', NULL, 0 FROM supplier_info
  UNION ALL SELECT 'invoice_payment', NULL, 0 FROM invoice_payment
)
GROUP BY ALL
