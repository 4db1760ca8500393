WITH recipe AS (
    SELECT DISTINCT pizza_id AS recipe_id, topping_id, topping_name
    FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ',')), ' ') AS token FROM pizza_recipes)
    JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
)
SELECT order_id, pizza_id, token, topping_name, topping_id IS NULL AS pointless
FROM (SELECT order_id, pizza_id, trim(unnest(string_split(exclusions, ',')), ' ') AS token FROM customer_orders)
LEFT JOIN recipe ON recipe_id = pizza_id AND topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
WHERE token <> ''
