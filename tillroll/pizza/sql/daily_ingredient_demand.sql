WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM customer_orders WHERE order_time IS NOT NULL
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
), daily AS (
    SELECT order_time::DATE AS order_date, topping_id, sum(quantity)::BIGINT AS quantity
    FROM lines JOIN quantities USING (line)
    GROUP BY ALL
)
SELECT today.*, sum(recent.quantity)::BIGINT AS quantity_7d
FROM daily AS today JOIN daily AS recent
    ON recent.topping_id = today.topping_id AND today.order_date - recent.order_date BETWEEN 0 AND 6
GROUP BY ALL
