SELECT s.subscription_id,
       CASE WHEN r.subscription_id IS NOT NULL THEN r.root_subscription_id END AS root_subscription_id,
       CASE WHEN r.subscription_id IS NOT NULL THEN r.chain_position END AS chain_position
FROM latest s
LEFT JOIN (
  WITH RECURSIVE walk(start_id, node, depth, path) AS (
    SELECT subscription_id, subscription_id, 0, [subscription_id] FROM latest
    UNION ALL
    SELECT w.start_id, p.subscription_id, w.depth + 1, list_append(w.path, p.subscription_id)
    FROM walk w
    JOIN latest c ON c.subscription_id = w.node
    JOIN latest p ON p.subscription_id = c.renewed_from_subscription_id
    WHERE NOT list_contains(w.path, p.subscription_id)
  )
  SELECT w.start_id AS subscription_id, w.node AS root_subscription_id,
         CAST(w.depth + 1 AS INTEGER) AS chain_position
  FROM walk w JOIN latest n ON n.subscription_id = w.node
  WHERE n.renewed_from_subscription_id IS NULL
     OR n.renewed_from_subscription_id NOT IN (SELECT subscription_id FROM latest)
) r ON s.subscription_id = r.subscription_id
