  SELECT 'clean_subscriptions' AS table_name, 'renewed_from_subscription_id' AS column_name, CAST(renewed_from_subscription_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscriptions WHERE renewed_from_subscription_id IS NOT NULL AND renewed_from_subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'company_alias_map' AS table_name, 'canonical_company_id' AS column_name, CAST(canonical_company_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM aliases WHERE canonical_company_id IS NOT NULL AND canonical_company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'account_owner_map' AS table_name, 'canonical_company_id' AS column_name, CAST(canonical_company_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM owners WHERE canonical_company_id IS NOT NULL AND NOT is_unmapped AND canonical_company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'subscription_dim' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscription_dim WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM customer_dim WHERE account_id IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'subscription_dim' AS table_name, 'canonical_company_id' AS column_name, CAST(canonical_company_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscription_dim WHERE canonical_company_id IS NOT NULL AND canonical_company_id NOT IN (SELECT canonical_company_id FROM customer_dim WHERE canonical_company_id IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'subscription_dim' AS table_name, 'renewed_from_subscription_id' AS column_name, CAST(renewed_from_subscription_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM subscription_dim WHERE renewed_from_subscription_id IS NOT NULL AND renewed_from_subscription_id NOT IN (SELECT subscription_id FROM subscription_dim WHERE subscription_id IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'subscription_id' AS column_name, CAST(subscription_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM fact WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscription_dim WHERE subscription_id IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'month_date' AS column_name, CAST(month_date AS VARCHAR) AS value, count(*) AS occurrences
  FROM fact WHERE month_date IS NOT NULL AND month_date NOT IN (SELECT month_date FROM month_dim WHERE month_date IS NOT NULL) GROUP BY 3
UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'canonical_company_id' AS column_name, CAST(canonical_company_id AS VARCHAR) AS value, count(*) AS occurrences
  FROM fact WHERE canonical_company_id IS NOT NULL AND canonical_company_id NOT IN (SELECT canonical_company_id FROM customer_dim WHERE canonical_company_id IS NOT NULL) GROUP BY 3
