WITH deliveries AS (
    SELECT order_id, runner_id, pickup_time, distance, duration,
           min(customer_id) AS customer_id, min(order_time) AS order_time, count(pizza_id) AS total_pizza,
           date_sub('minute', min(order_time), pickup_time) AS delay
    FROM runner_orders JOIN customer_orders USING (order_id)
    WHERE pickup_time IS NOT NULL
    GROUP BY order_id, runner_id, pickup_time, distance, duration
)
SELECT customer_id, avg(distance::DOUBLE) AS avg_distance FROM deliveries GROUP BY ALL
