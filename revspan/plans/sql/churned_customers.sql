SELECT canonical_company_id, reporting_month, base_revenue_nzd,
       CAST(base_revenue_nzd - retained_revenue_nzd AS DECIMAL(31,2)) AS lost_revenue_nzd
FROM detail
WHERE current_revenue_nzd <= 0 AND canonical_company_id IS NOT NULL
