SELECT id AS response_id, backend_id, entity, external_id, reason, body
FROM @checked_records
WHERE reason IS NOT NULL
