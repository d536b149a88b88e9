-- The pages reached by reading each run from page 1 until one is short or missing.
WITH RECURSIVE pages AS (
  SELECT id, run_id, page, len(elements) AS size FROM @readable_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY ingest_ts DESC, id DESC) = 1
),
walked AS (
  SELECT * FROM pages WHERE page = 1
  UNION ALL
  SELECT p.* FROM walked w JOIN pages p ON p.run_id = w.run_id AND p.page = w.page + 1
  WHERE w.size >= 100
)
SELECT * FROM walked
