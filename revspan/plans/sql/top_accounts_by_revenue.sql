SELECT CAST(row_number() OVER (ORDER BY revenue_nzd DESC, account_id) AS INTEGER) AS rank, account_id, revenue_nzd
FROM (SELECT account_id, CAST(sum(total_nzd) AS DECIMAL(20,2)) AS revenue_nzd
      FROM billable WHERE account_id IS NOT NULL GROUP BY 1)
ORDER BY revenue_nzd DESC, account_id
LIMIT 20
