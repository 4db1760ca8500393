SELECT product_id, count(DISTINCT customer_id) AS buyers FROM purchases GROUP BY ALL
