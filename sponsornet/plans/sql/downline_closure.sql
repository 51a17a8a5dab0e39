WITH RECURSIVE dim AS (
  SELECT c.consumer_id, t.consumer_type, c.status, c.sex, c.sponsor_id,
    CAST(2025 - YEAR(c.birth_date) AS INTEGER) AS age, f.first_period_id, c.country_code
  FROM consumers c
  JOIN consumer_types t ON t.consumer_type_id = c.consumer_type_id
  JOIN first_purchase f ON f.consumer_id = c.consumer_id
),
leaders AS (
  SELECT DISTINCT customerid AS leader_id FROM leader_report
  WHERE customerid IN (SELECT consumer_id FROM dim)
),
edges AS (
  SELECT DISTINCT consumer_id AS node, sponsor_id AS parent FROM dim
  WHERE consumer_type = 'Distribuidor' AND sponsor_id IS NOT NULL
),
walk(leader_id, level, member_id, path) AS (
  SELECT leader_id, 0, leader_id, [leader_id] FROM leaders
  UNION ALL
  SELECT w.leader_id, w.level + 1, e.node, list_append(w.path, e.node)
  FROM walk w JOIN edges e ON e.parent = w.member_id
  WHERE NOT list_contains(w.path, e.node)
),
closure AS (
  SELECT leader_id, CAST(MIN(level) AS INTEGER) AS level, member_id FROM walk GROUP BY leader_id, member_id
)
SELECT leader_id, level, member_id FROM closure
