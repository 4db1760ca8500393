SELECT customer_id, sum(price)::BIGINT AS total_amount,
       row_number() OVER (ORDER BY sum(price) DESC, customer_id) AS place
FROM purchases JOIN menu USING (product_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
