SELECT order_id, runner_id AS courier_id, distance AS kilometres, (0.30 * distance)::DECIMAL(18, 2) AS pay
FROM runner_orders
