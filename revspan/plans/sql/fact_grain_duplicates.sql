SELECT subscription_id, month_date, count(*) AS occurrences
FROM fact GROUP BY 1, 2 HAVING count(*) > 1
