WITH seeds AS (
  SELECT * FROM @done_moves
  WHERE direction = 'incoming' AND local_day BETWEEN '2024-04-01' AND '2024-09-30'
),
entries AS @sale_line_entries,
options AS (SELECT true AS keep_unbilled)
SELECT * FROM @delivery_report_rows
