SELECT order_id, COUNT(*) AS row_count, COUNT(DISTINCT loaded_at) AS version_count,
  MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
  arg_min(status_id, loaded_at) AS first_status_id, arg_max(status_id, loaded_at) AS last_status_id
FROM sales_orders GROUP BY order_id
