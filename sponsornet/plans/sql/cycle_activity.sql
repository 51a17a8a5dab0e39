WITH cycles AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 20 AND start_date >= DATE '2023-01-03' AND end_date < DATE '2024-12-31'
),
rated AS (
  SELECT o.country_code, c.period_id, o.consumer_id, o.order_flag, o.total_volume,
    (2 * CAST(o.total_price * 100 AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT)
       + SIGN(o.total_price) * CAST(r.avg_rate * 1000000 AS HUGEINT))
      // (2 * CAST(r.avg_rate * 1000000 AS HUGEINT)) AS usd16
  FROM sales_orders o
  JOIN cycles c ON c.start_date <= o.order_ts AND o.order_ts < c.end_date + INTERVAL 1 DAY
  JOIN periods wk ON wk.period_type_id = 10 AND wk.start_date <= o.order_ts AND o.order_ts < wk.end_date + INTERVAL 1 DAY
  JOIN fx_rates r ON r.period_id = wk.period_id AND r.currency_code = o.currency_code
  WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0
),
activity AS (
  SELECT country_code, period_id, consumer_id,
    CAST(SUM(order_flag) AS BIGINT) AS order_count,
    CAST(CAST(((2 * SUM(usd16) + SIGN(SUM(usd16)) * CAST(10000000000000 AS HUGEINT))
               // CAST(20000000000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(18,3)) AS sales_usd,
    CAST(SUM(total_volume) AS BIGINT) AS personal_volume
  FROM rated GROUP BY country_code, period_id, consumer_id
)
SELECT * FROM activity
