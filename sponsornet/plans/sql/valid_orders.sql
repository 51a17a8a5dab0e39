SELECT * FROM sales_orders WHERE status_id IN (7, 8, 9) AND order_flag <> 0
