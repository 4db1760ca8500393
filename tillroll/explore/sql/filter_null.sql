SELECT order_id, runner_id, distance FROM runner_orders WHERE pickup_time IS NULL AND runner_id IS NOT NULL
