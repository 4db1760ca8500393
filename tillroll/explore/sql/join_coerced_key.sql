SELECT token, count(*) AS times, topping_id, topping_name
FROM (SELECT trim(unnest(string_split(extras, ',')), ' ') AS token FROM customer_orders)
JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
GROUP BY ALL
