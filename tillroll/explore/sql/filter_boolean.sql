SELECT * FROM customer_orders WHERE pizza_id = 1 AND concat(exclusions, extras) <> ''
