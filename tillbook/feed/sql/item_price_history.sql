WITH changes AS (
  SELECT * FROM @item_versions
  WINDOW item AS (PARTITION BY backend_id, external_id ORDER BY updated_ts)
  QUALIFY row_number() OVER item = 1
    OR list_price IS DISTINCT FROM lag(list_price) OVER item
    OR cost IS DISTINCT FROM lag(cost) OVER item
)
SELECT
  backend_id, external_id, row_number() OVER periods AS version_no, list_price, cost,
  updated_ts AS valid_from, lead(updated_ts) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY backend_id, external_id ORDER BY updated_ts)
