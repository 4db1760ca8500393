SELECT * FROM customer_orders WHERE concat(exclusions, extras) = ''
