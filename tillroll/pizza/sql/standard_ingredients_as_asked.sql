WITH recipe AS (
    SELECT pizza_id, token, topping_id, topping_name
    FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ',')), ' ') AS token FROM pizza_recipes)
    JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
)
SELECT pizza_id, coalesce(string_agg(topping_name, ', ' ORDER BY topping_name), '') AS ingredients
FROM pizza_recipes LEFT JOIN (SELECT DISTINCT pizza_id, topping_id, topping_name FROM recipe) USING (pizza_id)
GROUP BY pizza_id
