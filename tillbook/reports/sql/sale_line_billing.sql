WITH entries AS @sale_line_entries
SELECT line_id AS sale_line_id, * EXCLUDE (line_id, price_unit) FROM @billing_totals
