SELECT * FROM (
  SELECT 'clean_companies' AS table_name, 'company_id' AS column_name, count(*) FILTER (WHERE company_id IS NULL) AS null_rows FROM companies
  UNION ALL
  SELECT 'clean_accounts' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_rows FROM accounts
  UNION ALL
  SELECT 'clean_accounts' AS table_name, 'crm_id' AS column_name, count(*) FILTER (WHERE crm_id IS NULL) AS null_rows FROM accounts
  UNION ALL
  SELECT 'clean_invoices' AS table_name, 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS null_rows FROM invoices
  UNION ALL
  SELECT 'clean_invoices' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_rows FROM invoices
  UNION ALL
  SELECT 'clean_invoices' AS table_name, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS null_rows FROM invoices
  UNION ALL
  SELECT 'clean_invoices' AS table_name, 'invoice_date' AS column_name, count(*) FILTER (WHERE invoice_date IS NULL) AS null_rows FROM invoices
  UNION ALL
  SELECT 'clean_subscriptions' AS table_name, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS null_rows FROM subscriptions
  UNION ALL
  SELECT 'clean_subscriptions' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_rows FROM subscriptions
  UNION ALL
  SELECT 'clean_subscriptions' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL) AS null_rows FROM subscriptions
  UNION ALL
  SELECT 'clean_subscriptions' AS table_name, 'end_date' AS column_name, count(*) FILTER (WHERE end_date IS NULL) AS null_rows FROM subscriptions
  UNION ALL
  SELECT 'company_alias_map' AS table_name, 'alias_id' AS column_name, count(*) FILTER (WHERE alias_id IS NULL) AS null_rows FROM aliases
  UNION ALL
  SELECT 'company_alias_map' AS table_name, 'canonical_company_id' AS column_name, count(*) FILTER (WHERE canonical_company_id IS NULL) AS null_rows FROM aliases
  UNION ALL
  SELECT 'account_owner_map' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_rows FROM owners
  UNION ALL
  SELECT 'account_owner_map' AS table_name, 'crm_id' AS column_name, count(*) FILTER (WHERE crm_id IS NULL) AS null_rows FROM owners
  UNION ALL
  SELECT 'account_owner_map' AS table_name, 'canonical_company_id' AS column_name, count(*) FILTER (WHERE canonical_company_id IS NULL) AS null_rows FROM owners
  UNION ALL
  SELECT 'account_owner_map' AS table_name, 'is_unmapped' AS column_name, count(*) FILTER (WHERE is_unmapped IS NULL) AS null_rows FROM owners
  UNION ALL
  SELECT 'customer_dim' AS table_name, 'canonical_company_id' AS column_name, count(*) FILTER (WHERE canonical_company_id IS NULL) AS null_rows FROM customer_dim
  UNION ALL
  SELECT 'customer_dim' AS table_name, 'is_unknown_company' AS column_name, count(*) FILTER (WHERE is_unknown_company IS NULL) AS null_rows FROM customer_dim
  UNION ALL
  SELECT 'customer_dim' AS table_name, 'is_unmapped' AS column_name, count(*) FILTER (WHERE is_unmapped IS NULL) AS null_rows FROM customer_dim
  UNION ALL
  SELECT 'subscription_dim' AS table_name, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS null_rows FROM subscription_dim
  UNION ALL
  SELECT 'subscription_dim' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_rows FROM subscription_dim
  UNION ALL
  SELECT 'subscription_dim' AS table_name, 'canonical_company_id' AS column_name, count(*) FILTER (WHERE canonical_company_id IS NULL) AS null_rows FROM subscription_dim
  UNION ALL
  SELECT 'subscription_dim' AS table_name, 'subscription_lineage_id' AS column_name, count(*) FILTER (WHERE subscription_lineage_id IS NULL) AS null_rows FROM subscription_dim
  UNION ALL
  SELECT 'subscription_dim' AS table_name, 'is_current' AS column_name, count(*) FILTER (WHERE is_current IS NULL) AS null_rows FROM subscription_dim
  UNION ALL
  SELECT 'subscription_dim' AS table_name, 'is_renewal' AS column_name, count(*) FILTER (WHERE is_renewal IS NULL) AS null_rows FROM subscription_dim
  UNION ALL
  SELECT 'month_dim' AS table_name, 'month_date' AS column_name, count(*) FILTER (WHERE month_date IS NULL) AS null_rows FROM month_dim
  UNION ALL
  SELECT 'month_dim' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_rows FROM month_dim
  UNION ALL
  SELECT 'month_dim' AS table_name, 'month_number' AS column_name, count(*) FILTER (WHERE month_number IS NULL) AS null_rows FROM month_dim
  UNION ALL
  SELECT 'month_dim' AS table_name, 'quarter' AS column_name, count(*) FILTER (WHERE quarter IS NULL) AS null_rows FROM month_dim
  UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'subscription_id' AS column_name, count(*) FILTER (WHERE subscription_id IS NULL) AS null_rows FROM fact
  UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'month_date' AS column_name, count(*) FILTER (WHERE month_date IS NULL) AS null_rows FROM fact
  UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'canonical_company_id' AS column_name, count(*) FILTER (WHERE canonical_company_id IS NULL) AS null_rows FROM fact
  UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'is_within_subscription_term' AS column_name, count(*) FILTER (WHERE is_within_subscription_term IS NULL) AS null_rows FROM fact
  UNION ALL
  SELECT 'subscription_month_fact' AS table_name, 'recognised_revenue_nzd' AS column_name, count(*) FILTER (WHERE recognised_revenue_nzd IS NULL) AS null_rows FROM fact
  UNION ALL
  SELECT 'grr_by_segment' AS table_name, 'reporting_month' AS column_name, count(*) FILTER (WHERE reporting_month IS NULL) AS null_rows FROM grr_by_segment
  UNION ALL
  SELECT 'grr_by_segment' AS table_name, 'size_grouped' AS column_name, count(*) FILTER (WHERE size_grouped IS NULL) AS null_rows FROM grr_by_segment
  UNION ALL
  SELECT 'grr_by_segment' AS table_name, 'grr_pct' AS column_name, count(*) FILTER (WHERE grr_pct IS NULL) AS null_rows FROM grr_by_segment
  UNION ALL
  SELECT 'grr_by_segment' AS table_name, 'cohort_customers' AS column_name, count(*) FILTER (WHERE cohort_customers IS NULL) AS null_rows FROM grr_by_segment
) WHERE null_rows > 0
