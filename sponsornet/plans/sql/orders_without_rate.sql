WITH weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2023-01-03' AND end_date < DATE '2024-12-31'
),
billed AS (
  SELECT o.*, w.period_id
  FROM sales_orders o
  JOIN weeks w ON w.start_date <= o.order_ts AND o.order_ts < w.end_date + INTERVAL 1 DAY
  WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0
)
SELECT currency_code, period_id, COUNT(*) AS dropped_rows,
  CAST(SUM(total_volume) AS BIGINT) AS dropped_volume,
  CAST(SUM(total_price) AS DECIMAL(28,2)) AS local_total
FROM billed b
WHERE NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.period_id = b.period_id AND r.currency_code = b.currency_code)
GROUP BY currency_code, period_id
