SELECT
  s.id AS sale_id,
  count(b.vendor_id) AS purchase_count,
  (SELECT coalesce(sum(quantity), 0) FROM @derive_purchases l WHERE l.sale_id = s.id)
    ::DECIMAL(28, 3) AS received_qty,
  coalesce(sum(b.amount_untaxed), 0)::DECIMAL(28, 2) AS bill_subtotal,
  coalesce(sum(b.amount_tax), 0)::DECIMAL(28, 2) AS bill_tax,
  coalesce(if(purchase_count > 0, s.send_ts, NULL), TIMESTAMP '2025-02-01') AS delivery_ts
FROM trade_order s
LEFT JOIN @derive_vendor_bills b ON b.sale_id = s.id
WHERE s.kind = 'sale' AND s.state = 'draft' AND s.backend_id IS NOT NULL
GROUP BY s.id, s.send_ts
