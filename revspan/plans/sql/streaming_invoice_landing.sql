SELECT
  regexp_replace(invoice_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS invoice_id,
  regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_id,
  regexp_replace(subscription_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS subscription_id,
  CAST(regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DATE) AS invoice_date,
  CAST(regexp_replace(total, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(10,2)) AS total,
  CAST(regexp_replace(total_nzd, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(10,2)) AS total_nzd,
  currency, status
FROM billing_invoices
WHERE COALESCE(regexp_replace(invoice_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') <> ''
  AND (invoice_date IS NULL OR (regexp_full_match(regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g'),
                                                  '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND try_strptime(regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '%Y-%m-%d') IS NOT NULL))
  AND (total IS NULL OR (regexp_full_match(regexp_replace(total, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
       AND abs(TRY_CAST(regexp_replace(total, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(38,10))) < 99999999.995))
  AND (total_nzd IS NULL OR (regexp_full_match(regexp_replace(total_nzd, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
       AND abs(TRY_CAST(regexp_replace(total_nzd, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(38,10))) < 99999999.995))
