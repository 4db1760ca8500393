SELECT product_id, count(*) AS units, count(customer_id) AS known_customer_units FROM purchases GROUP BY ALL
