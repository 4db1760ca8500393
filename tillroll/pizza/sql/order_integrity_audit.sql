SELECT order_id, 'no_dispatch' AS issue FROM customer_orders ANTI JOIN runner_orders USING (order_id)
UNION SELECT order_id, 'no_lines' FROM runner_orders ANTI JOIN customer_orders USING (order_id)
UNION SELECT order_id, 'mixed_customer' FROM customer_orders GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
UNION SELECT order_id, 'mixed_time' FROM customer_orders GROUP BY 1 HAVING count(DISTINCT order_time) > 1
UNION SELECT order_id, 'unknown_pizza' FROM customer_orders ANTI JOIN pizza_names USING (pizza_id)
UNION SELECT order_id, 'unknown_runner' FROM runner_orders ANTI JOIN runners USING (runner_id)
UNION SELECT order_id, 'pickup_before_order' FROM runner_orders JOIN customer_orders USING (order_id)
      GROUP BY order_id, pickup_time HAVING pickup_time < min(order_time)
UNION SELECT order_id, 'distance_without_pickup' FROM runner_orders
      WHERE distance IS NOT NULL AND pickup_time IS NULL
UNION SELECT order_id, 'no_speed' FROM runner_orders
      WHERE pickup_time IS NOT NULL AND (distance IS NULL OR coalesce(duration, 0) <= 0)
