SELECT CAST(date_trunc('month', end_date) AS DATE) AS end_month, size_grouped,
       count(DISTINCT subscription_id) AS ending_terms,
       count(DISTINCT subscription_id) FILTER (WHERE NOT is_current) AS renewed_terms,
       count(DISTINCT subscription_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM latest n WHERE n.renewed_from_subscription_id = t.subscription_id
                                  AND n.start_date <= t.end_date + 1)) AS gapless_terms,
       100.0::DOUBLE * renewed_terms / ending_terms AS renewal_pct
FROM (
  SELECT s.*, c.size_grouped FROM subscription_dim s JOIN customer_dim c USING (canonical_company_id)
  UNION ALL
  SELECT s.*, NULL FROM subscription_dim s
  WHERE subscription_id NOT IN (SELECT subscription_id FROM subscription_dim JOIN customer_dim USING (canonical_company_id))
) t
GROUP BY ALL
