WITH weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2023-01-03' AND end_date < DATE '2024-12-31'
)
SELECT o.consumer_id, o.country_code, o.currency_code, o.order_ts, o.status_id, o.order_flag,
  o.total_price, o.total_volume, w.period_id
FROM sales_orders o JOIN weeks w ON w.start_date <= o.order_ts AND o.order_ts < w.end_date + INTERVAL 1 DAY
WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0
