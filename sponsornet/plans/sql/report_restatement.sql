WITH RECURSIVE weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2023-01-03' AND end_date < DATE '2024-12-31'
),
billed AS (
  SELECT o.*, w.period_id
  FROM sales_orders o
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
  SELECT country_code, period_id, consumer_id, SUM(total_volume) AS latest,
    SUM(total_volume) FILTER (WHERE in_time) AS first, BOOL_OR(in_time) AS published
  FROM (SELECT r.*, r.loaded_at <= w.end_date + INTERVAL 3 DAY AS in_time FROM rated r JOIN weeks w ON w.period_id = r.period_id)
  GROUP BY country_code, period_id, consumer_id
),
dim AS (
  SELECT c.consumer_id, t.consumer_type, c.status, c.sex, c.sponsor_id,
    CAST(2025 - YEAR(c.birth_date) AS INTEGER) AS age, f.first_period_id, c.country_code
  FROM consumers c
  JOIN consumer_types t ON t.consumer_type_id = c.consumer_type_id
  JOIN first_purchase f ON f.consumer_id = c.consumer_id
),
labelled AS (
  SELECT a.*, d.consumer_type, d.sponsor_id,
    CASE WHEN a.period_id = d.first_period_id THEN 'Nuevo' ELSE 'Recompra' END AS sale_type
  FROM activity a LEFT JOIN dim d ON d.consumer_id = a.consumer_id
),
classified AS (
  SELECT * FROM labelled WHERE sponsor_id IS NOT NULL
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
),
totals AS (
  SELECT c.leader_id, s.period_id, CAST(SUM(COALESCE(s.first, 0)) AS BIGINT) AS first_volume,
    CAST(SUM(COALESCE(s.latest, 0)) AS BIGINT) AS latest_volume, COUNT(*) FILTER (WHERE s.published) AS first_count,
    COUNT(*) AS latest_count
  FROM closure c JOIN classified s ON s.sponsor_id = c.member_id
  WHERE s.consumer_type IS NOT NULL AND NOT (s.consumer_type = 'Cliente' AND s.sponsor_id = c.leader_id)
  GROUP BY c.leader_id, s.period_id
)
SELECT * FROM totals WHERE first_volume <> latest_volume OR first_count <> latest_count
