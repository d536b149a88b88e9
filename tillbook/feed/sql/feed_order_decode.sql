SELECT
  id AS response_id, backend_id, external_id, name, coupon, len(lines) AS line_count, send_ts,
  cancel_ts, registered_ts, updated_ts, cancel_ts IS NOT NULL AS is_cancelled, journal_id
FROM @sound_orders
