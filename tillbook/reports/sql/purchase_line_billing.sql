WITH entries AS @purchase_line_entries
SELECT line_id AS purchase_line_id, * EXCLUDE (line_id) FROM @billing_totals
