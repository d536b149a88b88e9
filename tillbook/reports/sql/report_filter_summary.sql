WITH stores AS (
  SELECT coalesce(string_agg(if(ref <> '', ref, name), ', ' ORDER BY id), '')
  FROM partner
  WHERE id IN (SELECT sale_partner_id FROM ledger_setup WHERE kind = 'backend')
),
methods AS (
  SELECT coalesce(string_agg(name, ', ' ORDER BY id), '')
  FROM ledger_setup
  WHERE kind = 'journal' AND payment_kind IS NOT NULL
)
SELECT * FROM (VALUES
  ('payment', 1, 'Payment Date', '2024/04/01 ~ '),
  ('payment', 2, 'Order Number', ''),
  ('payment', 3, 'Store Code', (FROM stores)),
  ('payment', 4, 'Payment Method', (FROM methods)),
  ('delivery', 1, 'Delivery Date', '2024/04/01 ~ '),
  ('delivery', 2, 'Store Code', (FROM stores)),
  ('delivery', 3, 'Status', 'paid'),
  ('receipt', 1, 'Purchase Date', '2024/04/01 ~ '),
  ('receipt', 2, 'Store Code', (FROM stores)),
  ('receipt', 3, 'Supplier Code', ''),
  ('receipt', 4, 'Product Code', ''),
  ('receipt', 5, 'Status', '')
) lines(report, line_no, label, value)
