SELECT DISTINCT order_id FROM customer_orders
