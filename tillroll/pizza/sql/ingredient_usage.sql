WITH delivered_lines AS (
    SELECT * FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL)
), recipe AS (
    SELECT pizza_id, token, topping_id, topping_name
    FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ',')), ' ') AS token FROM pizza_recipes)
    JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
), changes AS (
    SELECT order_id, false AS is_extra, trim(unnest(string_split(exclusions, ',')), ' ') AS changed
    FROM customer_orders
    UNION ALL
    SELECT order_id, true, trim(unnest(string_split(extras, ',')), ' ') FROM customer_orders
)
SELECT topping_id, topping_name, count(*) AS total_toppings
FROM delivered_lines JOIN recipe USING (pizza_id) JOIN changes USING (order_id)
WHERE is_extra = (changed = token)
GROUP BY ALL
ORDER BY total_toppings DESC, topping_id
