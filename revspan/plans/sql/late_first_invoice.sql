SELECT l.subscription_id, l.account_id, l.start_date, l.cancelled_date, CAST(l.start_date + 45 AS DATE) AS due_date,
       min(b.invoice_date) AS first_invoice_date
FROM latest l LEFT JOIN billable b ON b.subscription_id = l.subscription_id AND b.total_nzd > 0
WHERE l.start_date + 45 < (SELECT max(invoice_date) FROM invoices)
GROUP BY ALL HAVING min(b.invoice_date) IS NULL OR min(b.invoice_date) > l.start_date + 45
