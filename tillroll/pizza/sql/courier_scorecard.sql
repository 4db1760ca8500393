WITH deliveries AS (
    SELECT order_id, runner_id, pickup_time, distance, duration,
           min(customer_id) AS customer_id, min(order_time) AS order_time, count(pizza_id) AS total_pizza,
           date_sub('minute', min(order_time), pickup_time) AS delay
    FROM runner_orders JOIN customer_orders USING (order_id)
    WHERE pickup_time IS NOT NULL
    GROUP BY order_id, runner_id, pickup_time, distance, duration
)
SELECT runner_id, count(order_id) AS assigned, count(pickup_time) AS delivered,
       (0.30 * coalesce(sum(distance) FILTER (pickup_time IS NOT NULL), 0))::DECIMAL(18, 2) AS pay,
       avg(delay) AS avg_delay, avg(rating) FILTER (pickup_time IS NOT NULL) AS avg_rating
FROM runners
LEFT JOIN runner_orders USING (runner_id)
LEFT JOIN (SELECT order_id, delay FROM deliveries) USING (order_id)
LEFT JOIN rating_table USING (order_id)
GROUP BY runner_id
