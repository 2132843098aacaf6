SELECT size_grouped, months, customers_at_risk, lost_customers,
       product(1 - lost_customers / customers_at_risk) OVER (PARTITION BY size_grouped ORDER BY months) AS surviving_share
FROM (
  SELECT size_grouped, months, lost_customers,
         CAST(sum(customers) OVER (PARTITION BY size_grouped ORDER BY months DESC) AS BIGINT) AS customers_at_risk
  FROM (
    SELECT size_grouped, CAST(date_diff('month', first, last) AS INTEGER) AS months, count(*) AS customers,
           count(*) FILTER (last <= (SELECT anchor_month - INTERVAL 1 YEAR FROM anchor)) AS lost_customers
    FROM (SELECT canonical_company_id, min(month_date) AS first, max(month_date) AS last
          FROM cmr WHERE revenue_nzd > 0 GROUP BY canonical_company_id)
    JOIN (SELECT DISTINCT canonical_company_id, size_grouped FROM customer_dim) USING (canonical_company_id)
    GROUP BY 1, 2
  )
)
