SELECT m.month_date, cd.size_grouped, CAST(sum(m.revenue_nzd) AS DECIMAL(38,2)) AS revenue_nzd,
       count(DISTINCT CASE WHEN m.revenue_nzd > 0 THEN m.canonical_company_id END) AS paying_customers
FROM cmr m JOIN customer_dim cd ON m.canonical_company_id = cd.canonical_company_id
GROUP BY ALL
