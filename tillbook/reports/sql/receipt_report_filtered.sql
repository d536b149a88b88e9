WITH seeds AS (
  SELECT * FROM @done_moves
  WHERE direction = 'incoming'
    AND partner_id IN (SELECT id FROM partner WHERE company_type = 'company')
    AND product_id IN (SELECT id FROM product WHERE code IS NOT NULL)
),
entries AS (SELECT * FROM @purchase_line_entries WHERE state = 'open'),
options AS (SELECT false AS keep_unbilled, false AS any_store)
SELECT * FROM @receipt_report_rows
