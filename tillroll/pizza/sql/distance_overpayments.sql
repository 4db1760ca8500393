WITH deliveries AS (
    SELECT order_id, customer_id, runner_id, distance
    FROM (SELECT order_id, min(customer_id) AS customer_id FROM customer_orders GROUP BY order_id)
    JOIN runner_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND pickup_time IS NOT NULL AND distance > 0
), usual AS (
    SELECT customer_id, median(distance::DOUBLE)::DECIMAL(7, 2) AS usual_distance FROM deliveries GROUP BY customer_id
)
SELECT order_id, customer_id, runner_id, distance, usual_distance,
       (0.30 * (distance - usual_distance))::DECIMAL(18, 3) AS excess_pay
FROM deliveries JOIN usual USING (customer_id)
WHERE distance > 5 * usual_distance
