SELECT DISTINCT backend_id, entity, external_id, sha256(body) AS body_sha256
FROM feed_response
WHERE entity IN ('supplier', 'item', 'order') AND external_id IS NOT NULL
  AND http_status = 200 AND body IS NOT NULL
