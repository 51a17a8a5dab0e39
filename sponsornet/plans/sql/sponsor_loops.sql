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
)
SELECT consumer_id, loop_id, CAST(loop_length AS INTEGER) AS loop_length FROM members
