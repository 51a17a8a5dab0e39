WITH RECURSIVE changes AS (SELECT DISTINCT ON (change_seq) * FROM consumer_updates ORDER BY change_seq),
events AS (
  SELECT consumer_id, enrolled_at AS ev_at, CAST(-1 AS BIGINT) AS seq, 'S' AS op, consumer_type_id, sponsor_id, status, country_code
  FROM consumers
  UNION ALL
  SELECT consumer_id, changed_at, change_seq, op, consumer_type_id, sponsor_id, status, country_code FROM changes
),
weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2024-12-31' AND end_date < DATE '2025-12-30'
),
billed AS (
  SELECT o.*, w.period_id
  FROM sales_orders_2025 o
  JOIN weeks w ON w.start_date <= o.order_ts AND o.order_ts < w.end_date + INTERVAL 1 DAY
  WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0
),
rated AS (
  SELECT b.*, r.avg_rate,
    -- dollars at 16 decimals, rounded half away from zero, as an exact integer
    (2 * CAST(b.total_price * 100 AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT)
       + SIGN(b.total_price) * CAST(r.avg_rate * 1000000 AS HUGEINT))
      // (2 * CAST(r.avg_rate * 1000000 AS HUGEINT)) AS usd16
  FROM billed b
  JOIN fx_rates r ON r.period_id = b.period_id AND r.currency_code = b.currency_code
),
activity AS (
  SELECT country_code, period_id, consumer_id,
    CAST(SUM(order_flag) AS BIGINT) AS order_count,
    CAST(CAST(((2 * SUM(usd16) + SIGN(SUM(usd16)) * CAST(10000000000000 AS HUGEINT))
               // CAST(20000000000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(18,3)) AS sales_usd,
    CAST(SUM(total_volume) AS BIGINT) AS personal_volume
  FROM rated GROUP BY country_code, period_id, consumer_id
),
trans AS (
  SELECT consumer_id, ev_at, seq, op, sponsor_id, consumer_type_id,
    CASE WHEN LAG(op) OVER o = 'D' THEN NULL ELSE LAG(sponsor_id) OVER o END AS old_sponsor_id,
    CASE WHEN LAG(op) OVER o = 'D' THEN NULL ELSE LAG(consumer_type_id) OVER o END AS old_type_id
  FROM events WINDOW o AS (PARTITION BY consumer_id ORDER BY ev_at, seq)
),
last_change AS (
  SELECT * FROM changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY consumer_id ORDER BY changed_at DESC, change_seq DESC) = 1
),
current_file AS (
  SELECT c.consumer_id, c.consumer_type_id, c.sponsor_id, c.status, c.sex, c.birth_date, c.country_code, c.enrolled_at
  FROM consumers c WHERE c.consumer_id NOT IN (SELECT consumer_id FROM last_change)
  UNION ALL
  SELECT l.consumer_id, l.consumer_type_id, l.sponsor_id, l.status, c.sex, c.birth_date, l.country_code, c.enrolled_at
  FROM last_change l LEFT JOIN consumers c ON c.consumer_id = l.consumer_id
  WHERE l.op <> 'D'
),
people AS (
  SELECT c.consumer_id, c.sponsor_id, t.consumer_type
  FROM current_file c LEFT JOIN consumer_types t ON t.consumer_type_id = c.consumer_type_id
),
moves AS (
  SELECT x.seq AS change_seq, x.consumer_id, x.old_sponsor_id, x.sponsor_id AS new_sponsor_id, w.period_id, p.consumer_type
  FROM trans x
  JOIN periods w ON w.period_type_id = 10 AND w.start_date <= x.ev_at AND x.ev_at < w.end_date + INTERVAL 1 DAY
  LEFT JOIN people p ON p.consumer_id = x.consumer_id
  WHERE x.op IN ('I', 'U') AND x.old_sponsor_id <> x.sponsor_id
),
heads AS (
  SELECT customerid AS head FROM leader_report
  UNION SELECT consumer_id FROM moves WHERE consumer_type = 'Distribuidor'
),
walk(head, member_id, path) AS (
  SELECT head, head, [head] FROM heads
  UNION ALL
  SELECT w.head, e.consumer_id, list_append(w.path, e.consumer_id)
  FROM walk w JOIN people e ON e.sponsor_id = w.member_id
  WHERE e.consumer_type = 'Distribuidor' AND NOT list_contains(w.path, e.consumer_id)
),
closure AS (SELECT DISTINCT head, member_id FROM walk),
sides AS (
  SELECT m.change_seq, m.consumer_id, c.head AS leader_id, s.effect
  FROM moves m
  JOIN LATERAL (SELECT m.old_sponsor_id AS sponsor, 'lost' AS effect UNION ALL SELECT m.new_sponsor_id, 'gained') s ON TRUE
  JOIN closure c ON c.member_id = s.sponsor AND c.head IN (SELECT customerid FROM leader_report)
  WHERE NOT (m.consumer_type IS NOT DISTINCT FROM 'Cliente' AND c.head = s.sponsor)
),
affected AS (
  SELECT change_seq, consumer_id, leader_id, MIN(effect) AS effect FROM sides
  GROUP BY change_seq, consumer_id, leader_id HAVING COUNT(*) = 1
),
buyers AS (
  SELECT change_seq, consumer_id AS buyer, period_id FROM moves
  UNION
  SELECT m.change_seq, p.consumer_id, m.period_id FROM moves m
  JOIN closure c ON c.head = m.consumer_id JOIN people p ON p.sponsor_id = c.member_id
  WHERE m.consumer_type = 'Distribuidor'
),
volumes AS (
  SELECT b.change_seq, SUM(a.personal_volume) AS volume
  FROM buyers b JOIN activity a ON a.consumer_id = b.buyer AND a.period_id BETWEEN b.period_id + 1 AND b.period_id + 8
  GROUP BY b.change_seq
)
SELECT a.change_seq, a.leader_id, a.consumer_id, a.effect, CAST(COALESCE(v.volume, 0) AS BIGINT) AS moved_volume
FROM affected a LEFT JOIN volumes v ON v.change_seq = a.change_seq
