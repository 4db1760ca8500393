SELECT * FROM runner_orders WHERE pickup_time IS NOT NULL ORDER BY runner_id NULLS FIRST, pickup_time DESC, order_id
