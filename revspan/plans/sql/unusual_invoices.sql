SELECT invoice_id, subscription_id, currency, invoice_date, total, CAST(typical / 200 AS DECIMAL(12,3)) AS typical_total
FROM (
  SELECT *, median(abs(amount - typical)) OVER (PARTITION BY subscription_id, currency) AS spread
  FROM (
    SELECT *, CAST(total * 200 AS BIGINT) AS amount,
           median(CAST(total * 200 AS BIGINT)) OVER (PARTITION BY subscription_id, currency) AS typical,
           count(*) OVER (PARTITION BY subscription_id, currency) AS n
    FROM billable WHERE total > 0 AND subscription_id IS NOT NULL)
)
WHERE n >= 5 AND abs(amount - typical) > 5 * greatest(spread, typical / 100)
