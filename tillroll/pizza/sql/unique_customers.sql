SELECT count(DISTINCT customer_id) AS total_unique_customer, count(DISTINCT order_id) AS total_unique_orders
FROM customer_orders
