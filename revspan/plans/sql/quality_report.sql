SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures FROM (
  SELECT 'clean_companies', 'not_null', 'company_id', (SELECT count(*) FROM companies WHERE company_id IS NULL)
  UNION ALL
  SELECT 'clean_accounts', 'not_null', 'account_id', (SELECT count(*) FROM accounts WHERE account_id IS NULL)
  UNION ALL
  SELECT 'clean_accounts', 'not_null', 'crm_id', (SELECT count(*) FROM accounts WHERE crm_id IS NULL)
  UNION ALL
  SELECT 'clean_invoices', 'not_null', 'invoice_id', (SELECT count(*) FROM invoices WHERE invoice_id IS NULL)
  UNION ALL
  SELECT 'clean_invoices', 'not_null', 'account_id', (SELECT count(*) FROM invoices WHERE account_id IS NULL)
  UNION ALL
  SELECT 'clean_invoices', 'not_null', 'subscription_id', (SELECT count(*) FROM invoices WHERE subscription_id IS NULL)
  UNION ALL
  SELECT 'clean_invoices', 'not_null', 'invoice_date', (SELECT count(*) FROM invoices WHERE invoice_date IS NULL)
  UNION ALL
  SELECT 'clean_subscriptions', 'not_null', 'subscription_id', (SELECT count(*) FROM subscriptions WHERE subscription_id IS NULL)
  UNION ALL
  SELECT 'clean_subscriptions', 'not_null', 'account_id', (SELECT count(*) FROM subscriptions WHERE account_id IS NULL)
  UNION ALL
  SELECT 'clean_subscriptions', 'not_null', 'start_date', (SELECT count(*) FROM subscriptions WHERE start_date IS NULL)
  UNION ALL
  SELECT 'clean_subscriptions', 'not_null', 'end_date', (SELECT count(*) FROM subscriptions WHERE end_date IS NULL)
  UNION ALL
  SELECT 'company_alias_map', 'not_null', 'alias_id', (SELECT count(*) FROM aliases WHERE alias_id IS NULL)
  UNION ALL
  SELECT 'company_alias_map', 'not_null', 'canonical_company_id', (SELECT count(*) FROM aliases WHERE canonical_company_id IS NULL)
  UNION ALL
  SELECT 'account_owner_map', 'not_null', 'account_id', (SELECT count(*) FROM owners WHERE account_id IS NULL)
  UNION ALL
  SELECT 'account_owner_map', 'not_null', 'crm_id', (SELECT count(*) FROM owners WHERE crm_id IS NULL)
  UNION ALL
  SELECT 'account_owner_map', 'not_null', 'canonical_company_id', (SELECT count(*) FROM owners WHERE canonical_company_id IS NULL)
  UNION ALL
  SELECT 'account_owner_map', 'not_null', 'is_unmapped', (SELECT count(*) FROM owners WHERE is_unmapped IS NULL)
  UNION ALL
  SELECT 'customer_dim', 'not_null', 'canonical_company_id', (SELECT count(*) FROM customer_dim WHERE canonical_company_id IS NULL)
  UNION ALL
  SELECT 'customer_dim', 'not_null', 'is_unknown_company', (SELECT count(*) FROM customer_dim WHERE is_unknown_company IS NULL)
  UNION ALL
  SELECT 'customer_dim', 'not_null', 'is_unmapped', (SELECT count(*) FROM customer_dim WHERE is_unmapped IS NULL)
  UNION ALL
  SELECT 'subscription_dim', 'not_null', 'subscription_id', (SELECT count(*) FROM subscription_dim WHERE subscription_id IS NULL)
  UNION ALL
  SELECT 'subscription_dim', 'not_null', 'account_id', (SELECT count(*) FROM subscription_dim WHERE account_id IS NULL)
  UNION ALL
  SELECT 'subscription_dim', 'not_null', 'canonical_company_id', (SELECT count(*) FROM subscription_dim WHERE canonical_company_id IS NULL)
  UNION ALL
  SELECT 'subscription_dim', 'not_null', 'subscription_lineage_id', (SELECT count(*) FROM subscription_dim WHERE subscription_lineage_id IS NULL)
  UNION ALL
  SELECT 'subscription_dim', 'not_null', 'is_current', (SELECT count(*) FROM subscription_dim WHERE is_current IS NULL)
  UNION ALL
  SELECT 'subscription_dim', 'not_null', 'is_renewal', (SELECT count(*) FROM subscription_dim WHERE is_renewal IS NULL)
  UNION ALL
  SELECT 'month_dim', 'not_null', 'month_date', (SELECT count(*) FROM month_dim WHERE month_date IS NULL)
  UNION ALL
  SELECT 'month_dim', 'not_null', 'year', (SELECT count(*) FROM month_dim WHERE year IS NULL)
  UNION ALL
  SELECT 'month_dim', 'not_null', 'month_number', (SELECT count(*) FROM month_dim WHERE month_number IS NULL)
  UNION ALL
  SELECT 'month_dim', 'not_null', 'quarter', (SELECT count(*) FROM month_dim WHERE quarter IS NULL)
  UNION ALL
  SELECT 'subscription_month_fact', 'not_null', 'subscription_id', (SELECT count(*) FROM fact WHERE subscription_id IS NULL)
  UNION ALL
  SELECT 'subscription_month_fact', 'not_null', 'month_date', (SELECT count(*) FROM fact WHERE month_date IS NULL)
  UNION ALL
  SELECT 'subscription_month_fact', 'not_null', 'canonical_company_id', (SELECT count(*) FROM fact WHERE canonical_company_id IS NULL)
  UNION ALL
  SELECT 'subscription_month_fact', 'not_null', 'is_within_subscription_term', (SELECT count(*) FROM fact WHERE is_within_subscription_term IS NULL)
  UNION ALL
  SELECT 'subscription_month_fact', 'not_null', 'recognised_revenue_nzd', (SELECT count(*) FROM fact WHERE recognised_revenue_nzd IS NULL)
  UNION ALL
  SELECT 'grr_by_segment', 'not_null', 'reporting_month', (SELECT count(*) FROM grr_by_segment WHERE reporting_month IS NULL)
  UNION ALL
  SELECT 'grr_by_segment', 'not_null', 'size_grouped', (SELECT count(*) FROM grr_by_segment WHERE size_grouped IS NULL)
  UNION ALL
  SELECT 'grr_by_segment', 'not_null', 'grr_pct', (SELECT count(*) FROM grr_by_segment WHERE grr_pct IS NULL)
  UNION ALL
  SELECT 'grr_by_segment', 'not_null', 'cohort_customers', (SELECT count(*) FROM grr_by_segment WHERE cohort_customers IS NULL)
  UNION ALL
  SELECT 'clean_companies', 'unique', 'company_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM companies WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'clean_accounts', 'unique', 'account_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'clean_invoices', 'unique', 'invoice_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'clean_subscriptions', 'unique', 'subscription_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'company_alias_map', 'unique', 'alias_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM aliases WHERE alias_id IS NOT NULL GROUP BY alias_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'account_owner_map', 'unique', 'account_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM owners WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'customer_dim', 'unique', 'canonical_company_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_dim WHERE canonical_company_id IS NOT NULL GROUP BY canonical_company_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'customer_dim', 'unique', 'account_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_dim WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'subscription_dim', 'unique', 'subscription_id', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM subscription_dim WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'month_dim', 'unique', 'month_date', (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM month_dim WHERE month_date IS NOT NULL GROUP BY month_date HAVING count(*) > 1))
  UNION ALL
  SELECT 'clean_companies', 'accepted_values', 'size_grouped', (SELECT count(*) FROM companies WHERE size_grouped IS NOT NULL AND size_grouped NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Startup'))
  UNION ALL
  SELECT 'clean_accounts', 'accepted_values', 'currency', (SELECT count(*) FROM accounts WHERE currency IS NOT NULL AND currency NOT IN ('NZD', 'USD', 'GBP', 'AUD'))
  UNION ALL
  SELECT 'clean_invoices', 'accepted_values', 'status', (SELECT count(*) FROM invoices WHERE status IS NOT NULL AND status NOT IN ('PAID', 'POSTED', 'VOIDED'))
  UNION ALL
  SELECT 'clean_subscriptions', 'accepted_values', 'subscription_state', (SELECT count(*) FROM subscriptions WHERE subscription_state IS NOT NULL AND subscription_state NOT IN ('ACTIVE', 'EXPIRED', 'CANCELED'))
  UNION ALL
  SELECT 'customer_dim', 'accepted_values', 'size_grouped', (SELECT count(*) FROM customer_dim WHERE size_grouped IS NOT NULL AND size_grouped NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Startup', 'Unknown'))
  UNION ALL
  SELECT 'customer_dim', 'accepted_values', 'billing_currency', (SELECT count(*) FROM customer_dim WHERE billing_currency IS NOT NULL AND billing_currency NOT IN ('NZD', 'USD', 'GBP', 'AUD'))
  UNION ALL
  SELECT 'subscription_dim', 'accepted_values', 'subscription_state', (SELECT count(*) FROM subscription_dim WHERE subscription_state IS NOT NULL AND subscription_state NOT IN ('ACTIVE', 'EXPIRED', 'CANCELED'))
  UNION ALL
  SELECT 'month_dim', 'accepted_values', 'month_number', (SELECT count(*) FROM month_dim WHERE month_number IS NOT NULL AND month_number NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12))
  UNION ALL
  SELECT 'month_dim', 'accepted_values', 'quarter', (SELECT count(*) FROM month_dim WHERE quarter IS NOT NULL AND quarter NOT IN (1, 2, 3, 4))
  UNION ALL
  SELECT 'account_owner_map', 'accepted_values', 'is_unmapped', (SELECT count(*) FROM owners WHERE is_unmapped IS NOT NULL AND is_unmapped NOT IN (true, false))
  UNION ALL
  SELECT 'customer_dim', 'accepted_values', 'is_unknown_company', (SELECT count(*) FROM customer_dim WHERE is_unknown_company IS NOT NULL AND is_unknown_company NOT IN (true, false))
  UNION ALL
  SELECT 'customer_dim', 'accepted_values', 'is_unmapped', (SELECT count(*) FROM customer_dim WHERE is_unmapped IS NOT NULL AND is_unmapped NOT IN (true, false))
  UNION ALL
  SELECT 'subscription_dim', 'accepted_values', 'is_current', (SELECT count(*) FROM subscription_dim WHERE is_current IS NOT NULL AND is_current NOT IN (true, false))
  UNION ALL
  SELECT 'subscription_dim', 'accepted_values', 'is_renewal', (SELECT count(*) FROM subscription_dim WHERE is_renewal IS NOT NULL AND is_renewal NOT IN (true, false))
  UNION ALL
  SELECT 'subscription_month_fact', 'accepted_values', 'is_within_subscription_term', (SELECT count(*) FROM fact WHERE is_within_subscription_term IS NOT NULL AND is_within_subscription_term NOT IN (true, false))
  UNION ALL
  SELECT 'clean_subscriptions', 'relationship', 'renewed_from_subscription_id', (SELECT count(*) FROM subscriptions WHERE renewed_from_subscription_id IS NOT NULL AND renewed_from_subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL))
  UNION ALL
  SELECT 'company_alias_map', 'relationship', 'canonical_company_id', (SELECT count(*) FROM aliases WHERE canonical_company_id IS NOT NULL AND canonical_company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL))
  UNION ALL
  SELECT 'account_owner_map', 'relationship', 'canonical_company_id', (SELECT count(*) FROM owners WHERE canonical_company_id IS NOT NULL AND NOT is_unmapped AND canonical_company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL))
  UNION ALL
  SELECT 'subscription_dim', 'relationship', 'account_id', (SELECT count(*) FROM subscription_dim WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM customer_dim WHERE account_id IS NOT NULL))
  UNION ALL
  SELECT 'subscription_dim', 'relationship', 'canonical_company_id', (SELECT count(*) FROM subscription_dim WHERE canonical_company_id IS NOT NULL AND canonical_company_id NOT IN (SELECT canonical_company_id FROM customer_dim WHERE canonical_company_id IS NOT NULL))
  UNION ALL
  SELECT 'subscription_dim', 'relationship', 'renewed_from_subscription_id', (SELECT count(*) FROM subscription_dim WHERE renewed_from_subscription_id IS NOT NULL AND renewed_from_subscription_id NOT IN (SELECT subscription_id FROM subscription_dim WHERE subscription_id IS NOT NULL))
  UNION ALL
  SELECT 'subscription_month_fact', 'relationship', 'subscription_id', (SELECT count(*) FROM fact WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscription_dim WHERE subscription_id IS NOT NULL))
  UNION ALL
  SELECT 'subscription_month_fact', 'relationship', 'month_date', (SELECT count(*) FROM fact WHERE month_date IS NOT NULL AND month_date NOT IN (SELECT month_date FROM month_dim WHERE month_date IS NOT NULL))
  UNION ALL
  SELECT 'subscription_month_fact', 'relationship', 'canonical_company_id', (SELECT count(*) FROM fact WHERE canonical_company_id IS NOT NULL AND canonical_company_id NOT IN (SELECT canonical_company_id FROM customer_dim WHERE canonical_company_id IS NOT NULL))
  UNION ALL
  SELECT 'subscription_month_fact', 'range', 'recognised_revenue_nzd', (SELECT count(*) FROM fact WHERE recognised_revenue_nzd IS NOT NULL AND (recognised_revenue_nzd < 0))
  UNION ALL
  SELECT 'grr_by_segment', 'range', 'grr_pct', (SELECT count(*) FROM grr_by_segment WHERE grr_pct IS NOT NULL AND (grr_pct < 0 OR grr_pct > 100))
  UNION ALL
  SELECT 'grr_by_segment', 'range', 'cohort_customers', (SELECT count(*) FROM grr_by_segment WHERE cohort_customers IS NOT NULL AND (cohort_customers < 1))
  UNION ALL
  SELECT 'subscription_dim', 'current_unique', 'subscription_lineage_id', (SELECT count(*) FROM (SELECT subscription_lineage_id FROM subscription_dim WHERE is_current AND subscription_lineage_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'subscription_month_fact', 'unique_grain', 'subscription_id,month_date', (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY subscription_id, month_date HAVING count(*) > 1))
  UNION ALL
  SELECT 'subscription_dim', 'no_overlap', 'start_date,end_date', (SELECT count(*) FROM (
      SELECT start_date, end_date, lead(start_date) OVER w AS nxt, lead(1) OVER w AS has_next FROM subscription_dim
      WINDOW w AS (PARTITION BY account_id ORDER BY start_date NULLS FIRST, end_date NULLS FIRST))
    WHERE start_date IS NULL OR end_date IS NULL OR start_date >= end_date
       OR (has_next IS NOT NULL AND COALESCE(end_date > nxt, false)))
  UNION ALL
  SELECT 'subscription_month_fact', 'reconciliation', 'recognised_revenue_nzd', CASE WHEN (SELECT sum(recognised_revenue_nzd) FROM fact) IS NOT DISTINCT FROM (SELECT sum(revenue_nzd) FROM billed) THEN 0 ELSE 1 END
  UNION ALL
  SELECT 'month_dim', 'no_gaps', 'month_date', (SELECT count(*) FROM (
      SELECT unnest(generate_series(CAST(min(month_date) AS TIMESTAMP), CAST(max(month_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM month_dim)
    WHERE CAST(m AS DATE) NOT IN (SELECT month_date FROM month_dim))
) AS r(table_name, check_name, column_name, failures)
