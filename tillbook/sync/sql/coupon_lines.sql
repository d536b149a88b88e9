SELECT
  * EXCLUDE (cents, divisor),
  (-sign(divisor) * ((2 * cents * 10000000000 + abs(divisor)) // nullif(2 * abs(divisor), 0))
    ::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 6) AS price_unit
FROM (
  SELECT
    o.backend_id, o.external_id, p.id AS product_id, p.name, p.uom, 1::DECIMAL(18, 3) AS quantity,
    coalesce(list_sum(p.sale_taxes), 0)::DECIMAL(18, 4) AS tax_percent,
    (o.coupon * 100)::HUGEINT AS cents,
    ((100 + tax_percent) * 10000)::HUGEINT AS divisor
  FROM @first_eligible_orders o
  JOIN ledger_setup shop ON shop.id = o.backend_id AND shop.kind = 'backend'
  JOIN product p ON p.id = shop.coupon_product_id
  WHERE o.sale_id IS NULL AND o.coupon > 0
)
