SELECT topping_id, topping_name, count(*) AS total, 1 AS number
FROM (SELECT trim(unnest(string_split(exclusions, ',')), ' ') AS token FROM customer_orders)
JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
GROUP BY topping_id, topping_name
ORDER BY total DESC, topping_id
LIMIT 1
