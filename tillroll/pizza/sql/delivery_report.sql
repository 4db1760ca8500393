-- The speed is the fraction n / d, taken to the nearest integer in whole-number arithmetic.
WITH deliveries AS (
    SELECT order_id, runner_id, pickup_time, distance, duration,
           min(customer_id) AS customer_id, min(order_time) AS order_time, count(pizza_id) AS total_pizza,
           date_sub('minute', min(order_time), pickup_time) AS delay
    FROM runner_orders JOIN customer_orders USING (order_id)
    WHERE pickup_time IS NOT NULL
    GROUP BY order_id, runner_id, pickup_time, distance, duration
)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time, delay AS time_order_pickup, duration,
       sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS avg_speed, total_pizza
FROM (SELECT *, (distance * 10)::BIGINT * 6 AS n, nullif(duration, 0)::BIGINT AS d FROM deliveries)
JOIN rating_table USING (order_id)
