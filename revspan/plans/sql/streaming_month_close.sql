SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_date,
       CAST(COALESCE(sum(total_nzd) FILTER (WHERE NOT late), 0) AS DECIMAL(38,2)) AS closed_revenue_nzd,
       CAST(COALESCE(sum(total_nzd) FILTER (WHERE late), 0) AS DECIMAL(38,2)) AS late_revenue_nzd,
       count(*) FILTER (WHERE late) AS late_rows
FROM (
  SELECT *, first_arrival >= date_trunc('month', invoice_date) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS late
  FROM (SELECT * EXCLUDE (arrived_at), min(arrived_at) AS first_arrival FROM (
    SELECT
      regexp_replace(invoice_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS invoice_id,
      regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_id,
      regexp_replace(subscription_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS subscription_id,
      TRY_CAST(regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DATE) AS invoice_date,
      TRY_CAST(regexp_replace(total, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(10,2)) AS total,
      TRY_CAST(regexp_replace(total_nzd, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(10,2)) AS total_nzd,
      currency, status, CAST(arrived_at AS TIMESTAMP) AS arrived_at
    FROM billing_invoice_feed
    WHERE COALESCE(regexp_replace(invoice_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') <> ''
      AND (invoice_date IS NULL OR (regexp_full_match(regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g'),
                                                      '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '%Y-%m-%d') IS NOT NULL))
      AND (total IS NULL OR (regexp_full_match(regexp_replace(total, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
           AND abs(TRY_CAST(regexp_replace(total, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(38,10))) < 99999999.995))
      AND (total_nzd IS NULL OR (regexp_full_match(regexp_replace(total_nzd, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
           AND abs(TRY_CAST(regexp_replace(total_nzd, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(38,10))) < 99999999.995))
  )
  WHERE status <> 'VOIDED' AND invoice_date IS NOT NULL
  GROUP BY ALL)
)
GROUP BY ALL
