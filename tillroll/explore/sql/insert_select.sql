SELECT runner_id, count(*) AS deliveries, sum(distance)::DECIMAL(18, 1) AS kilometres, NULL::DATE AS paid_on
FROM runner_orders
WHERE pickup_time IS NOT NULL AND runner_id IS NOT NULL
GROUP BY runner_id
