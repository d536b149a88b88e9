WITH sales AS (FROM trade_order WHERE kind = 'sale')
SELECT 'confirm_order' AS action, id AS document_id FROM sales WHERE state = 'draft'
UNION
SELECT 'validate_picking', picking_id FROM stock_move
WHERE picking_id IS NOT NULL AND picking_state IN ('draft', 'confirmed', 'assigned')
UNION
SELECT 'create_invoice', id FROM sales
WHERE state IN ('sale', 'done') AND invoice_status = 'to invoice'
UNION
SELECT 'open_invoice', id FROM invoice WHERE state = 'draft'
UNION
SELECT 'close_order', id FROM sales WHERE state = 'sale' AND invoice_status = 'invoiced'
