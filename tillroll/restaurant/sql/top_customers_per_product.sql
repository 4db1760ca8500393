SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, customer_id)::INT AS place,
       product_name, customer_id, count(*) AS total_purchased
FROM purchases JOIN menu USING (product_id)
WHERE customer_id IS NOT NULL
GROUP BY product_id, product_name, customer_id
QUALIFY place <= 3
