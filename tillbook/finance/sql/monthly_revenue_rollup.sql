SELECT
  (3 - grouping(company) - grouping(month) - grouping(partner_id))::INT AS depth,
  company, month, partner_id,
  count(DISTINCT invoice_id) AS invoice_count,
  sum(if(type = 'out_refund', -net_jpy, net_jpy))::DECIMAL(28, 10) AS net_jpy,
  sum(if(type = 'out_refund', -tax_jpy, tax_jpy))::DECIMAL(28, 10) AS tax_jpy
FROM (SELECT *, strftime(date_invoice, '%Y-%m') AS month FROM @booked_lines)
WHERE type IN ('out_invoice', 'out_refund')
GROUP BY ROLLUP (company, month, partner_id)
HAVING count(*) > 0
