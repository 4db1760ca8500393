SELECT date_trunc('hour', order_time) AS hour_start, pizza_id, count(*) AS total_pizza
FROM customer_orders
WHERE order_time IS NOT NULL AND pizza_id IS NOT NULL
GROUP BY ALL
