SELECT 'companies' AS view_name, count(*) AS row_count FROM companies
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'invoices', count(*) FROM invoices
