WITH recipe AS (
    SELECT pizza_id, token, topping_id, topping_name
    FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ',')), ' ') AS token FROM pizza_recipes)
    JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
)
SELECT topping_id, topping_name FROM recipe WHERE pizza_id = 1
INTERSECT
SELECT topping_id, topping_name FROM recipe WHERE pizza_id = 2
