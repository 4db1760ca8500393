SELECT runner_id, round(avg(60 * distance::DOUBLE / nullif(duration, 0))::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed
FROM runner_orders
GROUP BY ALL
