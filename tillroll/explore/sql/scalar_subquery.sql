SELECT runner_id, count(*) AS deliveries, count(*) / (SELECT count(pickup_time) FROM runner_orders) AS share
FROM runner_orders
WHERE pickup_time IS NOT NULL
GROUP BY runner_id
