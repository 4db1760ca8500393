SELECT pizza_id, count(pizza_id) AS total_pizza, count(pizza_id) FILTER (pickup_time IS NOT NULL) AS delivered_pizza
FROM customer_orders LEFT JOIN runner_orders USING (order_id)
GROUP BY pizza_id
