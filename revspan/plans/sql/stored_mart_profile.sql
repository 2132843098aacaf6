SELECT 'customer_dim' AS table_name, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_dim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*)) GROUP BY column_name
UNION ALL
SELECT 'subscription_dim' AS table_name, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM subscription_dim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*)) GROUP BY column_name
UNION ALL
SELECT 'month_dim' AS table_name, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM month_dim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*)) GROUP BY column_name
UNION ALL
SELECT 'subscription_month_fact' AS table_name, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM fact) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*)) GROUP BY column_name
