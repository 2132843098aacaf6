  SELECT 'clean_companies' AS table_name, 'size_grouped' AS column_name, CAST(size_grouped AS VARCHAR) AS value, count(*) AS occurrences
  FROM companies WHERE size_grouped IS NOT NULL AND size_grouped NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Startup') GROUP BY 3
UNION ALL
  SELECT 'clean_accounts' AS table_name, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value, count(*) AS occurrences
  FROM accounts WHERE currency IS NOT NULL AND currency NOT IN ('NZD', 'USD', 'GBP', 'AUD') GROUP BY 3
UNION ALL
  SELECT 'clean_invoices' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS occurrences
  FROM invoices WHERE status IS NOT NULL AND status NOT IN ('PAID', 'POSTED', 'VOIDED') GROUP BY 3
UNION ALL
  SELECT 'clean_subscriptions' AS table_name, 'subscription_state' AS column_name, CAST(subscription_state AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscriptions WHERE subscription_state IS NOT NULL AND subscription_state NOT IN ('ACTIVE', 'EXPIRED', 'CANCELED') GROUP BY 3
UNION ALL
  SELECT 'customer_dim' AS table_name, 'size_grouped' AS column_name, CAST(size_grouped AS VARCHAR) AS value, count(*) AS occurrences
  FROM customer_dim WHERE size_grouped IS NOT NULL AND size_grouped NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Startup', 'Unknown') GROUP BY 3
UNION ALL
  SELECT 'customer_dim' AS table_name, 'billing_currency' AS column_name, CAST(billing_currency AS VARCHAR) AS value, count(*) AS occurrences
  FROM customer_dim WHERE billing_currency IS NOT NULL AND billing_currency NOT IN ('NZD', 'USD', 'GBP', 'AUD') GROUP BY 3
UNION ALL
  SELECT 'subscription_dim' AS table_name, 'subscription_state' AS column_name, CAST(subscription_state AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscription_dim WHERE subscription_state IS NOT NULL AND subscription_state NOT IN ('ACTIVE', 'EXPIRED', 'CANCELED') GROUP BY 3
UNION ALL
  SELECT 'month_dim' AS table_name, 'month_number' AS column_name, CAST(month_number AS VARCHAR) AS value, count(*) AS occurrences
  FROM month_dim WHERE month_number IS NOT NULL AND month_number NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12) GROUP BY 3
UNION ALL
  SELECT 'month_dim' AS table_name, 'quarter' AS column_name, CAST(quarter AS VARCHAR) AS value, count(*) AS occurrences
  FROM month_dim WHERE quarter IS NOT NULL AND quarter NOT IN (1, 2, 3, 4) GROUP BY 3
UNION ALL
  SELECT 'account_owner_map' AS table_name, 'is_unmapped' AS column_name, CAST(is_unmapped AS VARCHAR) AS value, count(*) AS occurrences
  FROM owners WHERE is_unmapped IS NOT NULL AND is_unmapped NOT IN (true, false) GROUP BY 3
UNION ALL
  SELECT 'customer_dim' AS table_name, 'is_unknown_company' AS column_name, CAST(is_unknown_company AS VARCHAR) AS value, count(*) AS occurrences
  FROM customer_dim WHERE is_unknown_company IS NOT NULL AND is_unknown_company NOT IN (true, false) GROUP BY 3
UNION ALL
  SELECT 'customer_dim' AS table_name, 'is_unmapped' AS column_name, CAST(is_unmapped AS VARCHAR) AS value, count(*) AS occurrences
  FROM customer_dim WHERE is_unmapped IS NOT NULL AND is_unmapped NOT IN (true, false) GROUP BY 3
UNION ALL
  SELECT 'subscription_dim' AS table_name, 'is_current' AS column_name, CAST(is_current AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscription_dim WHERE is_current IS NOT NULL AND is_current NOT IN (true, false) GROUP BY 3
UNION ALL
  SELECT 'subscription_dim' AS table_name, 'is_renewal' AS column_name, CAST(is_renewal AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscription_dim WHERE is_renewal IS NOT NULL AND is_renewal NOT IN (true, false) GROUP BY 3
UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'is_within_subscription_term' AS column_name, CAST(is_within_subscription_term AS VARCHAR) AS value, count(*) AS occurrences
  FROM fact WHERE is_within_subscription_term IS NOT NULL AND is_within_subscription_term NOT IN (true, false) GROUP BY 3
