SELECT order_id, trim(exclusions, ' ') AS exclusions, trim(extras, ' ') AS extras FROM customer_orders
