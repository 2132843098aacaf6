SELECT m.month AS reporting_month, size_grouped,
       CAST(sum(opening) AS DECIMAL(38,2)) AS opening_nzd,
       CAST(sum(CASE WHEN opening <= 0 AND closing > 0 THEN closing - opening ELSE 0 END) AS DECIMAL(38,2)) AS new_nzd,
       CAST(sum(CASE WHEN opening > 0 AND closing > opening THEN closing - opening ELSE 0 END) AS DECIMAL(38,2)) AS expansion_nzd,
       CAST(sum(CASE WHEN closing > 0 AND closing < opening THEN closing - opening ELSE 0 END) AS DECIMAL(38,2)) AS contraction_nzd,
       CAST(sum(CASE WHEN opening > 0 AND closing <= 0 THEN closing - opening ELSE 0 END) AS DECIMAL(38,2)) AS churned_nzd,
       CAST(sum(CASE WHEN opening <= 0 AND closing <= 0 THEN closing - opening ELSE 0 END) AS DECIMAL(38,2)) AS other_nzd,
       CAST(sum(closing) AS DECIMAL(38,2)) AS closing_nzd
FROM (
  SELECT c.canonical_company_id, c.size_grouped, w.month, COALESCE(a.revenue_nzd, 0) AS opening, COALESCE(b.revenue_nzd, 0) AS closing
  FROM (SELECT DISTINCT canonical_company_id, size_grouped FROM customer_dim) c
  CROSS JOIN (SELECT CAST(anchor_month - to_months(CAST(n AS INTEGER)) AS DATE) AS month FROM anchor, range(12) r(n)) w
  LEFT JOIN cmr a ON a.canonical_company_id = c.canonical_company_id AND a.month_date = w.month - INTERVAL 1 YEAR
  LEFT JOIN cmr b ON b.canonical_company_id = c.canonical_company_id AND b.month_date = w.month
) m
WHERE opening <> 0 OR closing <> 0
GROUP BY ALL
