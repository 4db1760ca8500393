SELECT DISTINCT ON (runner_id) * FROM runner_orders WHERE pickup_time IS NOT NULL ORDER BY pickup_time DESC, order_id
