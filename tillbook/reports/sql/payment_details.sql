SELECT * EXCLUDE (raw) FROM @settlement_rows
