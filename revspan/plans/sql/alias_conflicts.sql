SELECT alias_id, count(*) AS claims, count(DISTINCT canonical_company_id) AS companies
FROM aliases WHERE alias_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
