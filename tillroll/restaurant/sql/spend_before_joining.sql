SELECT customer_id, count(*) AS total_items, sum(price)::BIGINT AS total_amount
FROM members JOIN purchases USING (customer_id) JOIN menu USING (product_id)
WHERE order_date < joindate
GROUP BY ALL
