SELECT month_date, count(DISTINCT subscription_id) AS active_subscriptions,
       count(DISTINCT canonical_company_id) AS active_customers,
       CAST(sum(recognised_revenue_nzd) AS DECIMAL(30,2)) AS in_term_revenue_nzd
FROM fact WHERE is_within_subscription_term
GROUP BY ALL
