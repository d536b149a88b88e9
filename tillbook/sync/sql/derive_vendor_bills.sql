SELECT
  sale_id, vendor_id, 'in_invoice' AS type, 'open' AS state, purchase_name AS origin,
  count(*) AS line_count,
  sum(subtotal)::DECIMAL(28, 2) AS amount_untaxed,
  sum(tax)::DECIMAL(28, 2) AS amount_tax,
  sum(subtotal + tax)::DECIMAL(28, 2) AS amount_total
FROM (
  SELECT
    l.*,
    round(l.quantity::DECIMAL(20, 3) * l.price_unit, 2) AS subtotal,
    round(subtotal * coalesce(list_sum(p.purchase_taxes), 0) * 0.01, 2) AS tax
  FROM @derive_purchases l
  JOIN product p ON p.id = l.product_id
)
GROUP BY sale_id, vendor_id, purchase_name
