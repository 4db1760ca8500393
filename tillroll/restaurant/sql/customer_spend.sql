SELECT customer_id, sum(price)::BIGINT AS total_amount
FROM purchases JOIN menu USING (product_id)
GROUP BY ALL
