SELECT product_name, count(*) AS total_purchased
FROM purchases JOIN menu USING (product_id)
GROUP BY product_id, product_name
ORDER BY count(*) DESC, product_id
LIMIT 1
