-- The speed in tenths is the fraction n / d, taken to the nearest integer in whole-number arithmetic.
SELECT order_id, (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) * 0.1)::DECIMAL(12, 1) AS speed
FROM (SELECT order_id, (distance * 10)::BIGINT * 60 AS n, nullif(duration, 0)::BIGINT AS d FROM runner_orders)
