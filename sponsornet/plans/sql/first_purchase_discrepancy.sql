WITH rebuilt AS (
  SELECT o.consumer_id, arg_min(wk.period_id, o.order_ts) AS first_period_id
  FROM sales_orders o JOIN periods wk ON wk.period_type_id = 10
    AND wk.start_date <= o.order_ts AND o.order_ts < wk.end_date + INTERVAL 1 DAY
  WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0 AND o.order_ts IS NOT NULL
  GROUP BY o.consumer_id
),
given AS (
  SELECT consumer_id, COUNT(DISTINCT first_period_id) AS n, MIN(first_period_id) AS given_period_id
  FROM first_purchase GROUP BY consumer_id
),
both_sides AS (
  SELECT COALESCE(g.consumer_id, r.consumer_id) AS consumer_id, g.n, g.given_period_id, r.first_period_id AS computed_period_id
  FROM given g FULL JOIN rebuilt r ON r.consumer_id = g.consumer_id
)
SELECT consumer_id,
  CASE WHEN n > 1 THEN 'repeated' WHEN given_period_id IS NULL THEN 'missing'
       WHEN computed_period_id IS NULL THEN 'extra' WHEN given_period_id > computed_period_id THEN 'later'
       WHEN given_period_id < computed_period_id THEN 'earlier' END AS kind,
  given_period_id, computed_period_id
FROM both_sides WHERE kind IS NOT NULL
