SELECT r.cohort_month,
       CAST(datediff('month', r.cohort_month, r.month_date) AS INTEGER) AS months_since,
       CAST(max(s.customers) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE r.revenue_nzd > 0) AS BIGINT) AS paying_customers,
       CAST(sum(r.revenue_nzd) AS DECIMAL(38,2)) AS revenue_nzd
FROM (SELECT m.*, f.cohort_month
      FROM cmr m JOIN (SELECT canonical_company_id, min(month_date) AS cohort_month
                       FROM cmr WHERE revenue_nzd > 0 AND canonical_company_id IS NOT NULL
                       GROUP BY 1) f
        ON m.canonical_company_id = f.canonical_company_id
      WHERE m.month_date >= f.cohort_month) r
JOIN (SELECT cohort_month, count(*) AS customers
      FROM (SELECT canonical_company_id, min(month_date) AS cohort_month
            FROM cmr WHERE revenue_nzd > 0 AND canonical_company_id IS NOT NULL GROUP BY 1)
      GROUP BY 1) s
  ON r.cohort_month = s.cohort_month
GROUP BY r.cohort_month, r.month_date
