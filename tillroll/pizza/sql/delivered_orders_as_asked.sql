SELECT runner_id, count(pickup_time) AS total_successful_order
FROM runner_orders
GROUP BY ALL HAVING total_successful_order > 0
