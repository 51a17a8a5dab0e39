WITH weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2023-01-03' AND end_date < DATE '2024-12-31'
),
billed AS (
  SELECT o.consumer_id, o.country_code, o.currency_code, o.order_ts, o.status_id, o.order_flag,
    o.total_price, o.total_volume, w.period_id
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
)
SELECT consumer_id, country_code, currency_code, order_ts, status_id, order_flag, total_price, total_volume,
  period_id, avg_rate,
  CAST(CAST(usd16 AS DECIMAL(38,0)) * CAST('0.0000000000000001' AS DECIMAL(18,16)) AS DECIMAL(38,16)) AS usd_amount
FROM rated
