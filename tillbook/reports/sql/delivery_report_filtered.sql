WITH seeds AS (
  SELECT * FROM @done_moves
  WHERE direction = 'outgoing'
    AND partner_id IN (SELECT id FROM partner WHERE company_type = 'company')
),
entries AS (SELECT * FROM @sale_line_entries WHERE state = 'paid'),
options AS (SELECT false AS keep_unbilled)
SELECT * FROM @delivery_report_rows
