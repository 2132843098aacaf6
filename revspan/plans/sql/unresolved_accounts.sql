SELECT o.account_id, o.crm_id, a.company_name, o.canonical_company_id
FROM owners o JOIN accounts a ON o.account_id = a.account_id
WHERE o.is_unmapped
