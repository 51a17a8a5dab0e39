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
typed AS (
  SELECT h.consumer_id, h.valid_from, h.valid_to, h.sponsor_id, t.consumer_type
  FROM history h LEFT JOIN consumer_types t ON t.consumer_type_id = h.consumer_type_id
),
-- The tree of each week's end, and today's under a null week.
trees AS (
  SELECT w.period_id AS tree, v.* FROM weeks w JOIN typed v
    ON v.valid_from <= w.end_date + INTERVAL 1 DAY AND (v.valid_to IS NULL OR w.end_date + INTERVAL 1 DAY < v.valid_to)
  UNION ALL
  SELECT -1, v.* FROM typed v WHERE v.valid_to IS NULL
),
walk(tree, leader_id, member_id, path) AS (
  SELECT t.tree, l.leader_id, l.leader_id, [l.leader_id]
  FROM (SELECT DISTINCT tree FROM trees) t, (SELECT DISTINCT customerid AS leader_id FROM leader_report) l
  UNION ALL
  SELECT w.tree, w.leader_id, e.consumer_id, list_append(w.path, e.consumer_id)
  FROM walk w JOIN trees e ON e.tree = w.tree AND e.sponsor_id = w.member_id
  WHERE e.consumer_type = 'Distribuidor' AND NOT list_contains(w.path, e.consumer_id)
),
closure AS (SELECT DISTINCT tree, leader_id, member_id FROM walk),
counted AS (
  SELECT c.leader_id, a.period_id, c.tree, COALESCE(a.personal_volume, 0) AS volume
  FROM activity a
  JOIN trees b ON b.consumer_id = a.consumer_id AND b.tree IN (a.period_id, -1)
  JOIN closure c ON c.tree = b.tree AND c.member_id = b.sponsor_id
  WHERE b.consumer_type IS NOT NULL AND NOT (b.consumer_type = 'Cliente' AND b.sponsor_id = c.leader_id)
)
SELECT leader_id, period_id, CAST(SUM(CASE WHEN tree <> -1 THEN volume ELSE 0 END) AS BIGINT) AS valid_volume,
  CAST(SUM(CASE WHEN tree = -1 THEN volume ELSE 0 END) AS BIGINT) AS today_volume
FROM counted GROUP BY leader_id, period_id
