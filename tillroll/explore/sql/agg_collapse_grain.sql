SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(pizza_id) AS total_pizza
FROM customer_orders
GROUP BY order_id
