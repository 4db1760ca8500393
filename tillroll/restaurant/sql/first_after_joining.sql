SELECT customer_id, first(product_name ORDER BY order_date, product_id) AS product_name
FROM members JOIN purchases USING (customer_id) JOIN menu USING (product_id)
WHERE order_date > joindate
GROUP BY customer_id
