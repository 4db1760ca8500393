SELECT count(*) AS dispatches, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup FROM runner_orders
