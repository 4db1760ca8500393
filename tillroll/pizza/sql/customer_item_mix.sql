SELECT customer_id, pizza_id, pizza_name, count(*) AS total_pizza
FROM pizza_names JOIN customer_orders USING (pizza_id)
GROUP BY ALL
