WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM customer_orders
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
), listed AS (
    SELECT line,
           string_agg(if(quantity > 1, quantity || 'x', '') || topping_name, ', ' ORDER BY topping_name, topping_id)
               AS names
    FROM quantities
    GROUP BY line
)
SELECT lines.* EXCLUDE (line), pizza_name || ': ' || coalesce(names, '') AS ingredients
FROM lines LEFT JOIN pizza_names USING (pizza_id) LEFT JOIN listed USING (line)
