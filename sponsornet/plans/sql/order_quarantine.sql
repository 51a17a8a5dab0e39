WITH wk AS (SELECT period_id, start_date, end_date FROM periods WHERE period_type_id = 10)
SELECT o.order_id, o.loaded_at,
  CASE WHEN o.order_ts IS NULL THEN 'missing_order_ts'
       WHEN NOT EXISTS (SELECT 1 FROM wk WHERE wk.start_date <= o.order_ts AND o.order_ts < wk.end_date + INTERVAL 1 DAY) THEN 'outside_calendar'
       WHEN o.currency_code IS NULL THEN 'missing_currency'
       WHEN NOT EXISTS (SELECT 1 FROM wk JOIN fx_rates r ON r.period_id = wk.period_id
                        WHERE wk.start_date <= o.order_ts AND o.order_ts < wk.end_date + INTERVAL 1 DAY
                          AND r.currency_code = o.currency_code) THEN 'no_rate'
       WHEN o.consumer_id NOT IN (SELECT consumer_id FROM consumers WHERE consumer_id IS NOT NULL) THEN 'unknown_consumer'
  END AS reason
FROM sales_orders o
WHERE reason IS NOT NULL
