SELECT customer_id, sum(price::BIGINT * if(product_id = 1, 20, 10))::BIGINT AS points
FROM purchases JOIN menu USING (product_id)
GROUP BY ALL
