SELECT * FROM runner_orders WHERE pickup_time IS NOT NULL ORDER BY duration DESC NULLS LAST, order_id LIMIT 1
