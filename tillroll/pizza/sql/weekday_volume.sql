SELECT strftime(order_time, '%a') AS days, count(pizza_id) AS total_pizza, count(DISTINCT order_id) AS total_orders
FROM customer_orders
GROUP BY ALL
