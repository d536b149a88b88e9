SELECT
  *,
  doc->>'ORDER_DISP_NO' AS name,
  TRY_CAST(doc->>'COUPON_WARIBIKI' AS DECIMAL(18, 2)) AS coupon,
  TRY_CAST(doc->>'SEND_DATE' AS TIMESTAMP) - INTERVAL 9 HOUR AS send_ts,
  TRY_CAST(doc->>'CANCEL_DATE' AS TIMESTAMP) - INTERVAL 9 HOUR AS cancel_ts,
  (
    SELECT min(j.id) FROM ledger_setup j
    WHERE j.kind = 'journal'
      AND j.payment_kind = if((doc->>'KESSAI_ID') = '61', 'credit_card', 'payment_slip')
  ) AS journal_id,
  [
    {
      line_no: place::INT,
      line_number: TRY_CAST(line->>'ORDER_D_NO' AS BIGINT)::VARCHAR,
      item_number: TRY_CAST(line->>'ITEM_ID' AS BIGINT)::VARCHAR,
      name: line->>'ITEM_NAME',
      quantity: TRY_CAST(line->>'QUANTITY' AS DECIMAL(18, 3)),
      price_unit: TRY_CAST(line->>'TEIKA' AS DECIMAL(18, 6)),
      cost: TRY_CAST(line->>'SHIRE_PRICE' AS DECIMAL(18, 6))
    }
    FOR line, place IN json_extract(doc, '$.order_details[*]')
  ] AS lines,
  coalesce((doc->'ORDER_DISP_NO')::VARCHAR, 'null') NOT IN @unset_values
    AND coalesce((doc->'SEND_DATE')::VARCHAR, 'null') NOT IN @unset_values
    AND coalesce((doc->'FREE_ITEM1')::VARCHAR, 'null') NOT IN @unset_values
    AND coalesce((doc->'IS_TEIKI_HEADER_FLG')::VARCHAR, 'null') IN @unset_values AS is_eligible
FROM @sound_records
WHERE entity = 'order'
