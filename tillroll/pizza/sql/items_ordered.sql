SELECT count(*) FILTER (pizza_id IS NOT NULL) AS total_pizza FROM customer_orders
