SELECT customer_id, count(*) AS total_items,
       sum(price::BIGINT * if(product_id = 1 OR order_date - joindate BETWEEN 0 AND 7, 20, 10))::BIGINT AS points
FROM purchases JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
