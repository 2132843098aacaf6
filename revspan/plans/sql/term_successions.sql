SELECT account_id, subscription_id, start_date, end_date,
       lead(start_date) OVER w AS next_start_date,
       lead(1) OVER w IS NULL AS is_last
FROM subscription_dim
WINDOW w AS (PARTITION BY account_id ORDER BY start_date NULLS FIRST, end_date NULLS FIRST)
