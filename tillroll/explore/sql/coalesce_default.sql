SELECT order_id, coalesce(distance, 0)::DECIMAL(6, 1) AS kilometres, coalesce(duration, 0) AS minutes
FROM runner_orders
