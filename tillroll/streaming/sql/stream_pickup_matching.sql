SELECT order_id, runner_id, min(order_time) AS order_time, pickup_time,
       date_sub('minute', min(order_time), pickup_time) AS delay_minutes, count(pizza_id) AS total_pizza
FROM runner_orders JOIN customer_orders USING (order_id)
WHERE pickup_time BETWEEN order_time AND order_time + INTERVAL 120 MINUTE
GROUP BY order_id, runner_id, pickup_time
