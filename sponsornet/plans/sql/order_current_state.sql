WITH current_orders AS (
  SELECT DISTINCT o.* FROM sales_orders o
  WHERE o.loaded_at = (SELECT MAX(x.loaded_at) FROM sales_orders x WHERE x.order_id = o.order_id)
)
SELECT * FROM current_orders
