SELECT b.invoice_id, b.subscription_id, b.invoice_date, b.total_nzd, v.updated_at AS billed_valid_from,
       list_filter([CASE WHEN v.account_id IS DISTINCT FROM l.account_id THEN 'account_id' END,
                    CASE WHEN v.start_date IS DISTINCT FROM l.start_date THEN 'start_date' END,
                    CASE WHEN v.end_date IS DISTINCT FROM l.end_date THEN 'end_date' END,
                    CASE WHEN v.cancelled_date IS DISTINCT FROM l.cancelled_date THEN 'cancelled_date' END],
                   lambda c: c IS NOT NULL) AS changed_columns
FROM billable b
ASOF JOIN (SELECT DISTINCT * FROM subscriptions) v
  ON b.subscription_id = v.subscription_id AND CAST(b.invoice_date + 1 AS TIMESTAMP) > v.updated_at
JOIN latest l ON l.subscription_id = b.subscription_id
WHERE (v.account_id, v.start_date, v.end_date, v.cancelled_date)
      IS DISTINCT FROM (l.account_id, l.start_date, l.end_date, l.cancelled_date)
