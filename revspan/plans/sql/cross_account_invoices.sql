SELECT i.invoice_id, i.subscription_id, i.account_id AS invoice_account_id, s.account_id AS subscription_account_id,
       i.invoice_date, i.total_nzd,
       NOT EXISTS (SELECT canonical_company_id FROM owners WHERE account_id = i.account_id
                   INTERSECT
                   SELECT canonical_company_id FROM owners WHERE account_id = s.account_id) AS crosses_customers
FROM billable i JOIN latest s ON s.subscription_id = i.subscription_id AND s.account_id <> i.account_id
