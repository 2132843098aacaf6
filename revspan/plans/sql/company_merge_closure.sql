SELECT n.alias_id,
       CASE WHEN s.n_survivors = 1 AND NOT s.cyclic THEN s.survivor END AS surviving_company_id,
       CASE WHEN s.n_survivors = 1 AND NOT s.cyclic THEN CAST(s.hops AS INTEGER) END AS hops,
       NOT (s.n_survivors = 1 AND NOT s.cyclic) AS is_ambiguous
FROM (SELECT DISTINCT alias_id FROM aliases WHERE alias_id IS NOT NULL) n
JOIN (
  WITH RECURSIVE
    edges AS (SELECT DISTINCT alias_id AS src, canonical_company_id AS dst FROM aliases
              WHERE alias_id IS NOT NULL AND canonical_company_id IS NOT NULL AND alias_id <> canonical_company_id),
    reach(start_id, node, hops, path) AS (
      SELECT alias_id, alias_id, 0, [alias_id] FROM (SELECT DISTINCT alias_id FROM aliases WHERE alias_id IS NOT NULL)
      UNION ALL
      SELECT r.start_id, e.dst, r.hops + 1, list_append(r.path, e.dst)
      FROM reach r JOIN edges e ON e.src = r.node
      WHERE NOT list_contains(r.path, e.dst)
    ),
    cyc AS (
      SELECT DISTINCT r.node FROM reach r JOIN edges e ON e.src = r.node
      WHERE list_contains(r.path, e.dst)
    ),
    best AS (SELECT start_id, node, min(hops) AS hops FROM reach GROUP BY 1, 2)
  SELECT b.start_id,
         count(DISTINCT b.node) FILTER (WHERE b.node NOT IN (SELECT src FROM edges)) AS n_survivors,
         max(b.node) FILTER (WHERE b.node NOT IN (SELECT src FROM edges)) AS survivor,
         min(b.hops) FILTER (WHERE b.node NOT IN (SELECT src FROM edges)) AS hops,
         bool_or(b.node IN (SELECT node FROM cyc)
                 OR EXISTS (SELECT 1 FROM reach r2 WHERE r2.start_id = b.node AND r2.hops > 0 AND r2.node = b.node))
           AS cyclic
  FROM best b GROUP BY 1
) s ON s.start_id = n.alias_id
