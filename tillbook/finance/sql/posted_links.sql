-- Posted payments, once for each invoice they are linked to.
SELECT DISTINCT l.invoice_id, p.*
FROM invoice_payment l JOIN payment p ON p.id = l.payment_id AND p.state = 'posted'
