SELECT subscription_lineage_id, count(*) AS current_terms
FROM subscription_dim WHERE is_current AND subscription_lineage_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
