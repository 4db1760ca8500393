SELECT order_id, pickup_time, strftime(pickup_time, '%H') AS pickup_hour FROM runner_orders
