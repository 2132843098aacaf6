SELECT m.month AS reporting_month, m.currency, CAST(m.nzd AS DECIMAL(38,2)) AS revenue_nzd,
       CAST(COALESCE(y.nzd, 0) AS DECIMAL(38,2)) AS year_ago_revenue_nzd,
       CAST(m.total AS DOUBLE) * y.rate AS constant_rate_revenue_nzd
FROM (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, currency, sum(total) AS total, sum(total_nzd) AS nzd
      FROM billable GROUP BY ALL) m
LEFT JOIN (SELECT CAST(date_trunc('month', invoice_date) + INTERVAL 1 YEAR AS DATE) AS month, currency, sum(total_nzd) AS nzd,
                  CAST(sum(total_nzd) FILTER (total > 0) AS DOUBLE) / CAST(sum(total) FILTER (total > 0) AS DOUBLE) AS rate
           FROM billable GROUP BY ALL) y
  ON y.month = m.month AND y.currency IS NOT DISTINCT FROM m.currency
WHERE m.month > (SELECT anchor_month - INTERVAL 1 YEAR FROM anchor)
