SELECT DISTINCT s.subscription_id, s.canonical_company_id, s.end_date, l.cancelled_date,
       CAST(s.end_date - d AS INTEGER) AS days_left,
       CAST(COALESCE((SELECT sum(revenue_nzd) FROM billed b WHERE b.subscription_id = s.subscription_id
                      AND date_diff('month', b.month_date, d) BETWEEN 0 AND 11), 0) AS DECIMAL(38,2)) AS trailing_revenue_nzd
FROM subscription_dim s
JOIN latest l ON l.subscription_id = s.subscription_id
CROSS JOIN (SELECT max(invoice_date) AS d FROM invoices)
WHERE s.is_current AND s.end_date > d AND s.end_date <= d + INTERVAL 1 YEAR
