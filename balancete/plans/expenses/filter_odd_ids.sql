SELECT * FROM invoice_register WHERE id & 1 = 1
