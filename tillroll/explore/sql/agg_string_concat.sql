SELECT customer_id, string_agg(pizza_name, ', ' ORDER BY times DESC, pizza_id) AS pizzas
FROM (SELECT customer_id, pizza_id, count(*) AS times FROM customer_orders GROUP BY ALL)
JOIN pizza_names USING (pizza_id)
GROUP BY customer_id
