  SELECT 'clean_companies' AS table_name, 'company_id' AS column_name, CAST(company_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM companies WHERE company_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'clean_accounts' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM accounts WHERE account_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'clean_invoices' AS table_name, 'invoice_id' AS column_name, CAST(invoice_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM invoices WHERE invoice_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'clean_subscriptions' AS table_name, 'subscription_id' AS column_name, CAST(subscription_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'company_alias_map' AS table_name, 'alias_id' AS column_name, CAST(alias_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM aliases WHERE alias_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'account_owner_map' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM owners WHERE account_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'customer_dim' AS table_name, 'canonical_company_id' AS column_name, CAST(canonical_company_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM customer_dim WHERE canonical_company_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'customer_dim' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM customer_dim WHERE account_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'subscription_dim' AS table_name, 'subscription_id' AS column_name, CAST(subscription_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscription_dim WHERE subscription_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
  SELECT 'month_dim' AS table_name, 'month_date' AS column_name, CAST(month_date AS VARCHAR) AS value, count(*) AS occurrences
  FROM month_dim WHERE month_date IS NOT NULL GROUP BY 3 HAVING count(*) > 1
