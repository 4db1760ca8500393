SELECT order_date, product_id, count(*) AS units FROM purchases GROUP BY ALL
