WITH walked AS @walked_pages
SELECT run_id, page, slot, backend_id, entity, external_id
FROM @page_elements
WHERE id IN (SELECT id FROM walked) AND run_id IN (SELECT run_id FROM walked WHERE size < 100)
