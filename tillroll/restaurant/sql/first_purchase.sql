SELECT customer_id, first(product_name ORDER BY order_date NULLS FIRST, product_id) AS product_name
FROM purchases JOIN menu USING (product_id)
GROUP BY customer_id
