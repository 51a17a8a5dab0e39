WITH weeks AS (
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
  SELECT country_code, period_id, consumer_id,
    CAST(SUM(order_flag) AS BIGINT) AS order_count,
    CAST(CAST(((2 * SUM(usd16) + SIGN(SUM(usd16)) * CAST(10000000000000 AS HUGEINT))
               // CAST(20000000000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(18,3)) AS sales_usd,
    CAST(SUM(total_volume) AS BIGINT) AS personal_volume
  FROM rated GROUP BY country_code, period_id, consumer_id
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
people AS (SELECT DISTINCT consumer_id, age, sex FROM dim)
SELECT s.period_id,
  CASE WHEN p.age IS NULL THEN 'unknown' WHEN p.age < 25 THEN '<25' WHEN p.age < 35 THEN '25-34'
       WHEN p.age < 45 THEN '35-44' WHEN p.age < 55 THEN '45-54' ELSE '55+' END AS age_band,
  upper(trim(p.sex)) AS sex, COUNT(*) AS rows, CAST(SUM(COALESCE(s.personal_volume, 0)) AS BIGINT) AS volume
FROM classified s JOIN people p ON p.consumer_id = s.consumer_id
GROUP BY ALL
