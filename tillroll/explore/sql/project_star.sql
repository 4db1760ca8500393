SELECT customer_orders.*, pizza_name FROM customer_orders JOIN pizza_names USING (pizza_id)
