SELECT customer_id, order_date, count(*) AS items, sum(price)::BIGINT AS amount, joindate
FROM members JOIN purchases USING (customer_id) JOIN menu USING (product_id)
WHERE order_date >= joindate
GROUP BY ALL
