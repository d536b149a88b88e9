WITH seeds AS (
  SELECT * FROM @done_moves
  WHERE direction = 'outgoing' AND local_day BETWEEN '2024-04-01' AND '2024-09-30'
),
entries AS @purchase_line_entries,
options AS (SELECT true AS keep_unbilled, true AS any_store)
SELECT * FROM @receipt_report_rows
