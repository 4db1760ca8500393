SELECT runner_id, sum(distance)::DECIMAL(18, 1) AS kilometres, sum(duration)::BIGINT AS minutes
FROM runner_orders
GROUP BY ALL
