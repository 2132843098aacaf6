SELECT CAST(m AS DATE) AS month_date
FROM (SELECT unnest(generate_series(CAST(min(month_date) AS TIMESTAMP), CAST(max(month_date) AS TIMESTAMP),
                                    INTERVAL 1 MONTH)) AS m FROM month_dim)
WHERE CAST(m AS DATE) NOT IN (SELECT month_date FROM month_dim)
