SELECT * FROM invoices ORDER BY invoice_id NULLS LAST LIMIT 10
