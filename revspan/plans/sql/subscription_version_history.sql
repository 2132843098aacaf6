SELECT subscription_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY subscription_id ORDER BY updated_at) AS valid_to,
       updated_at = max(updated_at) OVER (PARTITION BY subscription_id) AS is_latest,
       account_id, renewed_from_subscription_id, subscription_state, start_date, end_date, cancelled_date
FROM (SELECT DISTINCT * FROM subscriptions WHERE subscription_id IS NOT NULL)
