SELECT
  *,
  doc->>'ITEM_NAME' AS name,
  doc->>'ITEM_CD' AS code,
  TRY_CAST(doc->>'TEIKA' AS DECIMAL(18, 6)) AS list_price,
  TRY_CAST(doc->>'SHIRE_PRICE' AS DECIMAL(18, 6)) AS cost,
  TRY_CAST(doc->>'TORIHIKISAKI_ID' AS BIGINT)::VARCHAR AS source_supplier_id
FROM @sound_records
WHERE entity = 'item'
