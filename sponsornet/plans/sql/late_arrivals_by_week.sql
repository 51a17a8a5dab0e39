WITH weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2023-01-03' AND end_date < DATE '2024-12-31'
)
SELECT w.period_id, COUNT(*) AS row_count,
  COUNT(*) FILTER (WHERE o.loaded_at > w.end_date + INTERVAL 3 DAY) AS late_row_count,
  MAX(CAST(trunc(epoch_us(o.loaded_at) - epoch_us(o.order_ts)) // 1000000 AS BIGINT)) AS max_delay_seconds
FROM sales_orders o JOIN weeks w ON w.start_date <= o.order_ts AND o.order_ts < w.end_date + INTERVAL 1 DAY
GROUP BY w.period_id
