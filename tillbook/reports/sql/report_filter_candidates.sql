SELECT 'store' AS filter_name, id AS value_id, ref AS code, name FROM partner WHERE is_customer
UNION ALL
SELECT 'supplier', id, ref, name FROM partner WHERE is_supplier
UNION ALL
SELECT 'payment_method', id, NULL, name FROM ledger_setup
WHERE kind = 'journal' AND journal_type IN ('bank', 'cash')
UNION ALL
SELECT 'product', id, code, name FROM product WHERE purchase_ok
