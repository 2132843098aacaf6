SELECT d.reporting_month, cd.size_grouped,
       CAST(count(DISTINCT CASE WHEN d.current_revenue_nzd > 0 THEN d.canonical_company_id END) AS DOUBLE)
         / CAST(count(DISTINCT d.canonical_company_id) AS DOUBLE) * 100 AS logo_retention_pct,
       count(DISTINCT CASE WHEN d.current_revenue_nzd > 0 THEN d.canonical_company_id END) AS retained_customers,
       count(DISTINCT d.canonical_company_id) AS cohort_customers
FROM detail d JOIN (SELECT DISTINCT canonical_company_id, size_grouped FROM customer_dim) cd
  ON d.canonical_company_id = cd.canonical_company_id
GROUP BY ALL
