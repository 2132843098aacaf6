SELECT account_id, count(*) AS failing_terms
FROM (SELECT account_id, start_date, end_date,
             lead(start_date) OVER w AS nxt, lead(1) OVER w AS has_next
      FROM subscription_dim
      WINDOW w AS (PARTITION BY account_id ORDER BY start_date NULLS FIRST, end_date NULLS FIRST))
WHERE start_date IS NULL OR end_date IS NULL OR start_date >= end_date
   OR (has_next IS NOT NULL AND COALESCE(end_date > nxt, false))
GROUP BY 1
