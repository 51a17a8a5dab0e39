WITH RECURSIVE walk(start_id, node, steps, path) AS (
  SELECT consumer_id, sponsor_id, 1, [consumer_id] FROM consumers WHERE sponsor_id IS NOT NULL
  UNION ALL
  SELECT w.start_id, c.sponsor_id, w.steps + 1, list_append(w.path, w.node)
  FROM walk w JOIN consumers c ON c.consumer_id = w.node
  WHERE c.sponsor_id IS NOT NULL AND NOT list_contains(w.path, w.node)
),
looped AS (SELECT start_id AS consumer_id, MIN(steps) AS loop_length FROM walk WHERE node = start_id GROUP BY start_id),
members AS (
  SELECT l.consumer_id, l.loop_length, (SELECT MIN(x) FROM (SELECT unnest(w.path) AS x FROM walk w WHERE w.start_id = l.consumer_id AND w.node = l.consumer_id AND w.steps = l.loop_length)) AS loop_id
  FROM looped l
),
typed AS (SELECT c.*, t.consumer_type FROM consumers c LEFT JOIN consumer_types t ON t.consumer_type_id = c.consumer_type_id),
issues AS (
  SELECT consumer_id, 'no_sponsor' AS issue FROM typed WHERE sponsor_id IS NULL
  UNION ALL SELECT consumer_id, 'unknown_sponsor' FROM typed WHERE sponsor_id IS NOT NULL AND sponsor_id NOT IN (SELECT consumer_id FROM consumers)
  UNION ALL SELECT consumer_id, 'self_sponsor' FROM typed WHERE sponsor_id = consumer_id
  UNION ALL SELECT consumer_id, 'in_loop' FROM looped
  UNION ALL SELECT consumer_id, 'unknown_type' FROM typed WHERE consumer_type IS NULL
  UNION ALL SELECT c.consumer_id, 'distributor_under_other' FROM typed c JOIN typed s ON s.consumer_id = c.sponsor_id
    WHERE c.consumer_type = 'Distribuidor' AND s.consumer_type IS DISTINCT FROM 'Distribuidor'
)
SELECT consumer_id, issue FROM issues
