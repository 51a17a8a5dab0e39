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
weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2024-12-31' AND end_date < DATE '2025-12-30'
),
typed AS (
  SELECT h.consumer_id, h.valid_from, h.valid_to, h.sponsor_id, t.consumer_type
  FROM history h LEFT JOIN consumer_types t ON t.consumer_type_id = h.consumer_type_id
),
instants AS (SELECT start_date AS moment FROM weeks UNION SELECT CAST(end_date + INTERVAL 1 DAY AS DATE) FROM weeks),
trees AS (
  SELECT i.moment, v.consumer_id, v.sponsor_id, v.consumer_type FROM instants i JOIN typed v
    ON v.valid_from <= i.moment AND (v.valid_to IS NULL OR i.moment < v.valid_to)
),
walk(moment, leader_id, member_id, path) AS (
  SELECT i.moment, l.leader_id, l.leader_id, [l.leader_id]
  FROM instants i, (SELECT DISTINCT customerid AS leader_id FROM leader_report) l
  UNION ALL
  SELECT w.moment, w.leader_id, e.consumer_id, list_append(w.path, e.consumer_id)
  FROM walk w JOIN trees e ON e.moment = w.moment AND e.sponsor_id = w.member_id
  WHERE e.consumer_type = 'Distribuidor' AND NOT list_contains(w.path, e.consumer_id)
),
members AS (SELECT DISTINCT moment, leader_id, member_id FROM walk WHERE member_id <> leader_id),
before AS (SELECT w.period_id, m.leader_id, m.member_id FROM weeks w JOIN members m ON m.moment = w.start_date),
later AS (SELECT w.period_id, m.leader_id, m.member_id FROM weeks w JOIN members m ON m.moment = w.end_date + INTERVAL 1 DAY),
compared AS (
  SELECT COALESCE(b.period_id, a.period_id) AS period_id, COALESCE(b.leader_id, a.leader_id) AS leader_id,
    COALESCE(b.member_id, a.member_id) AS member_id, b.member_id IS NOT NULL AS was, a.member_id IS NOT NULL AS stays
  FROM before b FULL JOIN later a ON a.period_id = b.period_id AND a.leader_id = b.leader_id AND a.member_id = b.member_id
),
known AS (SELECT DISTINCT moment, consumer_id FROM trees),
judged AS (
  SELECT c.*, k1.consumer_id IS NOT NULL AS known_before, k2.consumer_id IS NOT NULL AS known_later
  FROM compared c JOIN weeks w ON w.period_id = c.period_id
  LEFT JOIN known k1 ON k1.moment = w.start_date AND k1.consumer_id = c.member_id
  LEFT JOIN known k2 ON k2.moment = w.end_date + INTERVAL 1 DAY AND k2.consumer_id = c.member_id
)
SELECT leader_id, period_id, COUNT(*) FILTER (WHERE NOT was AND NOT known_before) AS joined_new,
  COUNT(*) FILTER (WHERE NOT was AND known_before) AS joined_moved,
  COUNT(*) FILTER (WHERE NOT stays AND NOT known_later) AS left_deleted,
  COUNT(*) FILTER (WHERE NOT stays AND known_later) AS left_moved, COUNT(*) FILTER (WHERE stays) AS members
FROM judged GROUP BY leader_id, period_id HAVING COUNT(*) FILTER (WHERE was <> stays) > 0
