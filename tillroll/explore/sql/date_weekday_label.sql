SELECT order_id, pickup_time, strftime(pickup_time, '%a') AS pickup_day FROM runner_orders
