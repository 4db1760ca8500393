SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM customer_orders
