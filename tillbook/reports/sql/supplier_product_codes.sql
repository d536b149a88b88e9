SELECT *, first(product_code) OVER (PARTITION BY template_id ORDER BY supplier_id) AS default_code
FROM (
  SELECT template_id, supplier_id, first(product_code ORDER BY sequence, id) AS product_code
  FROM supplier_info
  WHERE product_code IS NOT NULL
  GROUP BY ALL
)
