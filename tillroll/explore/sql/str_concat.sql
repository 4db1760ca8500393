SELECT order_id, runner_id || '-' || order_id AS tracking_code FROM runner_orders
