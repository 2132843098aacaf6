SELECT month_date,
       CAST(billed - lag(billed, 1, 0) OVER (ORDER BY month_date) AS DECIMAL(38,2)) AS billed_nzd,
       CAST(earned - lag(earned, 1, 0) OVER (ORDER BY month_date) AS DECIMAL(38,2)) AS earned_nzd,
       CAST(billed - earned AS DECIMAL(38,2)) AS deferred_nzd
FROM (
  WITH periods AS (
    SELECT subscription_id, opens, end_date,
           lead(opens) OVER (PARTITION BY subscription_id ORDER BY opens) AS following,
           lag(opens) OVER (PARTITION BY subscription_id ORDER BY opens) AS earlier
    FROM (SELECT DISTINCT subscription_id, invoice_date AS opens FROM billable WHERE total_nzd > 0)
    JOIN latest USING (subscription_id)
  ), spans AS (
    SELECT b.invoice_date, CAST(b.total_nzd * 100 AS HUGEINT) AS cents,
           greatest(b.invoice_date, CASE
             WHEN p.following IS NOT NULL THEN p.following - 1
             WHEN p.earlier IS NOT NULL THEN p.opens + CAST(p.opens - p.earlier AS INTEGER) - 1
             ELSE p.end_date END) AS until
    FROM billable b ASOF LEFT JOIN periods p ON b.subscription_id = p.subscription_id AND b.invoice_date >= p.opens
  ), months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(invoice_date)), date_trunc('month', max(until)),
                                       INTERVAL 1 MONTH)) AS DATE) AS month_date
    FROM spans
  ), passed AS (
    SELECT month_date, cents, until - invoice_date + 1 AS days,
           least(until, last_day(month_date)) - invoice_date + 1 AS gone
    FROM months JOIN spans ON invoice_date <= last_day(month_date)
  )
  SELECT month_date, CAST(sum(cents) AS DECIMAL(30,0)) * 0.01 AS billed,
         CAST(sum(sign(cents) * ((2 * abs(cents) * gone + days) // (2 * days))) AS DECIMAL(30,0)) * 0.01 AS earned
  FROM passed GROUP BY month_date
)
