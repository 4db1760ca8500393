SELECT count(pickup_time) AS total_successful_order FROM runner_orders
