WITH RECURSIVE changes AS (SELECT DISTINCT ON (change_seq) * FROM consumer_updates ORDER BY change_seq),
events AS (
  SELECT consumer_id, enrolled_at AS ev_at, CAST(-1 AS BIGINT) AS seq, 'S' AS op, consumer_type_id, sponsor_id, status, country_code
  FROM consumers
  UNION ALL
  SELECT consumer_id, changed_at, change_seq, op, consumer_type_id, sponsor_id, status, country_code FROM changes
),
hist AS (
  SELECT consumer_id, ev_at AS valid_from, LEAD(ev_at) OVER (PARTITION BY consumer_id ORDER BY ev_at, seq) AS valid_to,
    op, seq, consumer_type_id, sponsor_id, status, country_code
  FROM events
),
history AS (
  SELECT consumer_id, CAST(ROW_NUMBER() OVER (PARTITION BY consumer_id ORDER BY valid_from, seq) AS INTEGER) AS version,
    valid_from, valid_to, consumer_type_id, sponsor_id, status, country_code
  FROM hist WHERE op <> 'D'
),
state AS (
  SELECT h.consumer_id, t.consumer_type, h.sponsor_id FROM history h
  LEFT JOIN consumer_types t ON t.consumer_type_id = h.consumer_type_id
  WHERE h.valid_from <= TIMESTAMP '2025-04-01 00:00:00' AND (h.valid_to IS NULL OR TIMESTAMP '2025-04-01 00:00:00' < h.valid_to)
),
dim AS (SELECT consumer_id, consumer_type, sponsor_id FROM state),
leaders AS (SELECT DISTINCT customerid AS leader_id FROM leader_report WHERE customerid IN (SELECT consumer_id FROM state)),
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
