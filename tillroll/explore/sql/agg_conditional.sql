SELECT runner_id, count(*) - count(pickup_time) AS failed, failed / count(*) AS failure_rate,
       (sum(distance) FILTER (pickup_time IS NULL))::DECIMAL(18, 1) AS wasted_kilometres
FROM runner_orders
GROUP BY runner_id
