SELECT d.reporting_month, cd.country,
       CAST(sum(d.retained_revenue_nzd) AS DOUBLE) / CAST(sum(d.base_revenue_nzd) AS DOUBLE) * 100 AS grr_pct,
       count(DISTINCT d.canonical_company_id) AS cohort_customers
FROM detail d JOIN customer_dim cd ON d.canonical_company_id = cd.canonical_company_id
GROUP BY ALL
