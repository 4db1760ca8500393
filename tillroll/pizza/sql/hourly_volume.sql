SELECT strftime(order_time, '%H') AS hours, count(*) FILTER (pizza_id IS NOT NULL) AS total_pizza
FROM customer_orders
GROUP BY 1
ORDER BY 1 NULLS FIRST
