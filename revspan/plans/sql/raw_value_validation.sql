SELECT table_name, column_name, row_id, raw_value FROM (
  SELECT 'crm_companies' AS table_name, 'created_at' AS column_name,
         regexp_replace(company_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS row_id, created_at AS raw_value,
         regexp_replace(created_at, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS v, 'date' AS kind FROM crm_companies
  UNION ALL
  SELECT 'billing_accounts', 'created_at', regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), created_at,
         regexp_replace(created_at, '^\p{Zs}+|\p{Zs}+$', '', 'g'), 'date' FROM billing_accounts
  UNION ALL
  SELECT 'billing_subscriptions', c.name, regexp_replace(subscription_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), c.val,
         regexp_replace(c.val, '^\p{Zs}+|\p{Zs}+$', '', 'g'), c.kind
  FROM billing_subscriptions,
       LATERAL (VALUES ('start_date', start_date, 'date'), ('end_date', end_date, 'date'),
                       ('cancelled_date', cancelled_date, 'date'), ('creation_time', creation_time, 'timestamp'),
                       ('updated_at', updated_at, 'timestamp')) c(name, val, kind)
  UNION ALL
  SELECT 'billing_invoices', c.name, regexp_replace(invoice_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), c.val,
         regexp_replace(c.val, '^\p{Zs}+|\p{Zs}+$', '', 'g'), c.kind
  FROM billing_invoices,
       LATERAL (VALUES ('invoice_date', invoice_date, 'date'), ('total', total, 'amount'),
                       ('total_nzd', total_nzd, 'amount')) c(name, val, kind)
)
WHERE raw_value IS NOT NULL AND NOT (
  (kind = 'date' AND regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)
  OR (kind = 'timestamp' AND regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  OR (kind = 'amount' AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
      AND abs(TRY_CAST(v AS DECIMAL(38,10))) < 99999999.995))
