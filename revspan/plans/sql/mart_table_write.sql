SELECT 'customer_dim' AS table_name, count(*) AS row_count FROM customer_dim
UNION ALL SELECT 'subscription_dim', count(*) FROM subscription_dim
UNION ALL SELECT 'month_dim', count(*) FROM month_dim
UNION ALL SELECT 'subscription_month_fact', count(*) FROM fact
