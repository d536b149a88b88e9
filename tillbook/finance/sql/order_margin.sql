WITH sales AS (FROM trade_order WHERE kind = 'sale'),
owned AS (
  SELECT
    l.type,
    l.net_jpy,
    CASE l.type
      WHEN 'out_invoice' THEN (SELECT order_id FROM order_line WHERE id = l.sale_line_id)
      WHEN 'out_refund' THEN (
        SELECT min(s.id)
        FROM invoice_line original
        JOIN order_line o ON o.id = original.sale_line_id
        JOIN sales s ON s.id = o.order_id
        WHERE original.invoice_id = l.refund_invoice_id)
      ELSE (
        SELECT min(s.id)
        FROM order_line o
        JOIN trade_order p ON p.id = o.order_id AND p.kind = 'purchase'
        JOIN sales s ON s.name = p.origin
        WHERE o.id = l.purchase_line_id)
    END AS sale_id
  FROM @booked_lines l
)
SELECT
  s.id AS sale_id,
  sum(if(type = 'out_invoice', net_jpy, 0))::DECIMAL(28, 10) AS revenue_jpy,
  sum(if(type = 'out_refund', net_jpy, 0))::DECIMAL(28, 10) AS refund_jpy,
  sum(CASE type WHEN 'in_invoice' THEN net_jpy WHEN 'in_refund' THEN -net_jpy ELSE 0 END)
    ::DECIMAL(28, 10) AS cost_jpy,
  (revenue_jpy - refund_jpy - cost_jpy)::DECIMAL(28, 10) AS margin_jpy
FROM sales s
LEFT JOIN owned ON owned.sale_id = s.id
GROUP BY s.id
