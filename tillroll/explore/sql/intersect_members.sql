SELECT customer_id FROM customer_orders WHERE pizza_id = 1 AND customer_id IS NOT NULL
INTERSECT
SELECT customer_id FROM customer_orders WHERE pizza_id = 2
