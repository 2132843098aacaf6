SELECT subscription_id, month_date, canonical_company_id, recognised_revenue_nzd
FROM fact WHERE NOT is_within_subscription_term AND recognised_revenue_nzd <> 0
