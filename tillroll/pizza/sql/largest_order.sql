WITH sizes AS (
    SELECT order_id, pickup_time, count(pizza_id) AS size
    FROM customer_orders LEFT JOIN runner_orders USING (order_id)
    GROUP BY ALL
)
SELECT max(size) AS total_pizza, max(size) FILTER (pickup_time IS NOT NULL) AS total_pizza_as_asked
FROM sizes
HAVING count(*) > 0
