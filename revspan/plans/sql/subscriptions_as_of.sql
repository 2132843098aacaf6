SELECT f.subscription_id, f.canonical_company_id, cd.size_grouped, s.start_date, s.end_date,
       s.subscription_state, f.recognised_revenue_nzd
FROM fact f
JOIN subscription_dim s ON f.subscription_id = s.subscription_id AND f.canonical_company_id = s.canonical_company_id
LEFT JOIN customer_dim cd ON f.canonical_company_id = cd.canonical_company_id
WHERE f.month_date = DATE '2024-06-01' AND f.is_within_subscription_term
