WITH RECURSIVE up(consumer_id, ancestor_id, distance, path, cur_has_edge) AS (
  SELECT c.consumer_id, c.sponsor_id, 1, [c.consumer_id, c.sponsor_id], 1
  FROM consumers c WHERE c.sponsor_id IS NOT NULL AND c.sponsor_id <> c.consumer_id
  UNION ALL
  SELECT u.consumer_id, s.sponsor_id, u.distance + 1, list_append(u.path, s.sponsor_id), 1
  FROM up u JOIN consumers s ON s.consumer_id = u.ancestor_id
  WHERE s.sponsor_id IS NOT NULL AND NOT list_contains(u.path, s.sponsor_id)
),
leaders AS (SELECT DISTINCT customerid AS leader_id FROM leader_report)
SELECT consumer_id, arg_min(ancestor_id, distance) AS leader_id, CAST(MIN(distance) AS INTEGER) AS distance
FROM up WHERE ancestor_id IN (SELECT leader_id FROM leaders) AND ancestor_id <> consumer_id
GROUP BY consumer_id
