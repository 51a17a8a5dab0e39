WITH rebuilt AS (
  SELECT o.consumer_id, arg_min(wk.period_id, o.order_ts) AS first_period_id
  FROM sales_orders o JOIN periods wk ON wk.period_type_id = 10
    AND wk.start_date <= o.order_ts AND o.order_ts < wk.end_date + INTERVAL 1 DAY
  WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0 AND o.order_ts IS NOT NULL
  GROUP BY o.consumer_id
)
SELECT consumer_id, first_period_id FROM rebuilt
