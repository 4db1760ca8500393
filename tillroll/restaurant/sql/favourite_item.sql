SELECT customer_id, first(product_name ORDER BY units DESC, product_id) AS product_name
FROM (SELECT customer_id, product_id, count(*) AS units FROM purchases GROUP BY ALL) JOIN menu USING (product_id)
GROUP BY customer_id
