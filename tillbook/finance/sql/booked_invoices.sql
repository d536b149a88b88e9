SELECT * FROM invoice WHERE state IN ('open', 'in_payment', 'paid')
