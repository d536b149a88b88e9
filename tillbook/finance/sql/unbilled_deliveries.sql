SELECT
  month_end, company, currency,
  count(*) AS line_count,
  sum(excess)::DECIMAL(28, 3) AS unbilled_qty,
  sum(excess * price_unit)::DECIMAL(38, 9) AS unbilled_amount
FROM (
  SELECT
    l.*,
    (
      SELECT coalesce(sum(done_qty), 0) FROM @done_moves m
      WHERE m.sale_line_id = l.id AND direction = 'outgoing' AND reverses_id IS NULL
        AND local_day <= month_end
    ) - (
      SELECT coalesce(sum(quantity), 0) FROM @booked_lines b
      WHERE b.sale_line_id = l.id AND type = 'out_invoice' AND refund_invoice_id IS NULL
        AND date_invoice <= month_end
    ) AS excess
  FROM (
    SELECT
      l.id, l.price_unit, s.company, s.currency,
      last_day(make_date(2024, unnest(range(1, 13)), 1)) AS month_end
    FROM order_line l JOIN trade_order s ON s.id = l.order_id AND s.kind = 'sale'
  ) l
)
WHERE excess > 0
GROUP BY ALL
