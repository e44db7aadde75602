SELECT * FROM invoice_register ORDER BY id LIMIT 10
