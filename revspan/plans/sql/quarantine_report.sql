SELECT column_name, reason, count(*) AS rejected_rows
FROM (
  SELECT 'invoice_id' AS column_name, 'missing' AS reason FROM billing_invoice_feed
  WHERE COALESCE(regexp_replace(invoice_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') = ''
  UNION ALL
  SELECT 'invoice_date', CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'out_of_range' ELSE 'malformed' END
  FROM (SELECT regexp_replace(invoice_date, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS v FROM billing_invoice_feed)
  WHERE v IS NOT NULL AND (NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(v AS DATE) IS NULL)
  UNION ALL
  SELECT name, CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN 'out_of_range' ELSE 'malformed' END
  FROM (SELECT 'total' AS name, regexp_replace(total, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS v FROM billing_invoice_feed
        UNION ALL
        SELECT 'total_nzd', regexp_replace(total_nzd, '^\p{Zs}+|\p{Zs}+$', '', 'g') FROM billing_invoice_feed)
  WHERE v IS NOT NULL AND (NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
                           OR abs(TRY_CAST(v AS DECIMAL(38,10))) >= 99999999.995)
)
GROUP BY ALL
