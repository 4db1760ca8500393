SELECT order_id, runner_id, distance, duration FROM runner_orders WHERE distance <> 0 AND duration > 5 * distance
