SELECT *, row_number() OVER (ORDER BY total_pizza DESC, customer_id) AS place
FROM (SELECT customer_id, count(pizza_id) AS total_pizza FROM customer_orders GROUP BY ALL)
WHERE customer_id IS NOT NULL
