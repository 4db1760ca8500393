WITH delivered_lines AS (
    SELECT * FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL)
), lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM delivered_lines
), tokens AS (
    SELECT line, 'recipe' AS list, trim(unnest(string_split(toppings, ',')), ' ') AS token
    FROM lines JOIN pizza_recipes USING (pizza_id)
    UNION ALL SELECT line, 'exclusions', trim(unnest(string_split(exclusions, ',')), ' ') FROM lines
    UNION ALL SELECT line, 'extras', trim(unnest(string_split(extras, ',')), ' ') FROM lines
), quantities AS (
    SELECT line, topping_id, topping_name,
           if(bool_or(list = 'exclusions'), 0, count_if(list = 'recipe')) + count_if(list = 'extras') AS quantity
    FROM tokens JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
    GROUP BY ALL HAVING quantity > 0
)
SELECT topping_id, topping_name, sum(quantity)::BIGINT AS total_toppings
FROM quantities
GROUP BY ALL
ORDER BY total_toppings DESC, topping_id
