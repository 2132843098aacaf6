SELECT account_id, CAST(place AS INTEGER) AS match_rank, company_id, account_name, company_name, similarity, has_account
FROM (
  WITH unresolved AS (
    SELECT a.account_id, a.company_name,
           ' ' || trim(regexp_replace(lower(a.company_name), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) || ' ' AS name
    FROM owners o JOIN accounts a USING (account_id) WHERE o.is_unmapped
  ), named AS (
    SELECT company_id, company_name,
           ' ' || trim(regexp_replace(lower(company_name), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) || ' ' AS name,
           company_id IN (SELECT canonical_company_id FROM owners WHERE NOT is_unmapped) AS has_account
    FROM companies
  ), a AS (
    SELECT *, list_distinct([substr(name, i, 3) for i in range(1, length(name) - 1)]) AS parts FROM unresolved WHERE name <> '  '
  ), c AS (
    SELECT *, list_distinct([substr(name, i, 3) for i in range(1, length(name) - 1)]) AS parts FROM named WHERE name <> '  '
  ), pairs AS (
    SELECT a.account_id, c.company_id, a.company_name AS account_name, c.company_name, c.has_account,
           len(list_intersect(a.parts, c.parts)) / len(list_distinct(a.parts || c.parts)) AS similarity
    FROM a, c
  ), once AS (
    SELECT DISTINCT ON (account_id, company_id) * FROM pairs WHERE similarity >= 0.7
    ORDER BY account_id, company_id, similarity DESC, account_name, company_name
  )
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY similarity DESC, has_account, company_id) AS place
  FROM once
)
WHERE place <= 3
