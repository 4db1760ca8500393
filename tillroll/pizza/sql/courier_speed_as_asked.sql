-- The speed in hundredths is the fraction n / d, taken to the nearest integer in whole-number arithmetic.
SELECT runner_id, order_id,
       row_number() OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id) AS delivery_number,
       (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01)::DECIMAL(12, 2) AS avg_speed
FROM (SELECT *, (distance * 10)::BIGINT * 600 AS n, nullif(duration, 0)::BIGINT AS d FROM runner_orders)
WHERE pickup_time IS NOT NULL
