  SELECT 'subscription_month_fact' AS table_name, 'recognised_revenue_nzd' AS column_name, CAST(recognised_revenue_nzd AS DOUBLE) AS value, count(*) AS occurrences
  FROM fact WHERE recognised_revenue_nzd IS NOT NULL AND (recognised_revenue_nzd < 0) GROUP BY 3
UNION ALL
  SELECT 'grr_by_segment' AS table_name, 'grr_pct' AS column_name, CAST(grr_pct AS DOUBLE) AS value, count(*) AS occurrences
  FROM grr_by_segment WHERE grr_pct IS NOT NULL AND (grr_pct < 0 OR grr_pct > 100) GROUP BY 3
UNION ALL
  SELECT 'grr_by_segment' AS table_name, 'cohort_customers' AS column_name, CAST(cohort_customers AS DOUBLE) AS value, count(*) AS occurrences
  FROM grr_by_segment WHERE cohort_customers IS NOT NULL AND (cohort_customers < 1) GROUP BY 3
