WITH weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2023-01-03' AND end_date < DATE '2024-12-31'
),
currencies AS (SELECT DISTINCT currency_code FROM sales_orders WHERE currency_code IS NOT NULL)
SELECT c.currency_code, w.period_id,
  (SELECT COUNT(*) FROM fx_rates r WHERE r.period_id = w.period_id AND r.currency_code = c.currency_code) AS rate_rows
FROM currencies c CROSS JOIN weeks w
WHERE (SELECT COUNT(*) FROM fx_rates r WHERE r.period_id = w.period_id AND r.currency_code = c.currency_code) <> 1
