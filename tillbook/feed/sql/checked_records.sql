-- Every record once, with its body as JSON in "doc" and, unless it is sound, a reason.
WITH records AS (
  SELECT *, if(json_valid(body), body, 'null')::JSON AS doc
  FROM (SELECT DISTINCT * FROM feed_response)
  WHERE external_id IS NOT NULL AND entity IN ('supplier', 'item', 'order')
),
rules(entity, field, kind, required) AS (VALUES
  ('supplier', 'TORIHIKISAKI_ID', 'integer', false),
  ('supplier', 'TORIHIKISAKI_CD', 'text', true),
  ('supplier', 'TORIHIKISAKI_NAME', 'text', true),
  ('item', 'ITEM_ID', 'integer', false),
  ('item', 'ITEM_CD', 'text', false),
  ('item', 'ITEM_NAME', 'text', true),
  ('item', 'TEIKA', 'price', false),
  ('item', 'SHIRE_PRICE', 'price', false),
  ('item', 'TORIHIKISAKI_ID', 'integer', false),
  ('item', 'REGIST_DATE', 'time', false),
  ('item', 'UPDATE_DATE', 'time', false),
  ('order', 'ORDER_NO', 'integer', false),
  ('order', 'ORDER_DISP_NO', 'text', false),
  ('order', 'KESSAI_ID', 'integer', false),
  ('order', 'SEND_DATE', 'time', false),
  ('order', 'CANCEL_DATE', 'time', false),
  ('order', 'REGIST_DATE', 'time', false),
  ('order', 'UPDATE_DATE', 'time', false),
  ('order', 'COUPON_WARIBIKI', 'money', false),
  ('order', 'order_details', 'lines', true),
  ('line', 'ORDER_D_NO', 'integer', false),
  ('line', 'ITEM_ID', 'integer', false),
  ('line', 'ITEM_NAME', 'text', false),
  ('line', 'QUANTITY', 'quantity', false),
  ('line', 'TEIKA', 'price', false),
  ('line', 'SHIRE_PRICE', 'price', false)
),
objects AS (
  SELECT id, entity, doc FROM records
  UNION ALL
  SELECT id, 'line', unnest(json_extract(doc, '$.order_details[*]')) FROM records
  WHERE entity = 'order'
),
fields AS (
  SELECT id, kind, required, json_extract(doc, field) AS v, json_extract_string(doc, field) AS text
  FROM objects JOIN rules USING (entity)
),
faults AS (
  SELECT
    id,
    bool_or(required AND text IS NULL) AS missing_field,
    bool_or(text IS NOT NULL AND NOT CASE
      WHEN kind IN ('text', 'time') THEN json_type(v) = 'VARCHAR'
      WHEN kind = 'lines' THEN json_type(v) = 'ARRAY'
        AND len([1 FOR element IN json_type(v, '$[*]') IF element <> 'OBJECT']) = 0
      ELSE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(TRY_CAST(text AS DECIMAL(38, 18)) = CASE kind
          WHEN 'integer' THEN TRY_CAST(text AS BIGINT)
          WHEN 'money' THEN TRY_CAST(text AS DECIMAL(18, 2))
          WHEN 'quantity' THEN TRY_CAST(text AS DECIMAL(18, 3))
          ELSE TRY_CAST(text AS DECIMAL(18, 6)) END, false)
    END) AS wrong_type,
    bool_or(kind = 'time' AND text <> '0000-00-00 00:00:00' AND NOT (
      regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND text >= '0001' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL)) AS bad_time
  FROM fields
  GROUP BY id
)
SELECT
  records.*,
  CASE
    WHEN http_status <> 200 THEN 'http_error'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
    WHEN missing_field THEN 'missing_field'
    WHEN wrong_type THEN 'wrong_type'
    WHEN bad_time THEN 'bad_time'
  END AS reason
FROM records JOIN faults USING (id)
