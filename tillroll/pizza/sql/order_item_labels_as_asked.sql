WITH lists AS (
    SELECT exclusions AS list FROM customer_orders UNION SELECT extras FROM customer_orders
), tokens AS (
    SELECT list, generate_subscripts(string_split(list, ','), 1) AS n,
           trim(unnest(string_split(list, ',')), ' ') AS token
    FROM lists
), named AS (
    SELECT list, string_agg(topping_name, ', ' ORDER BY n) AS names
    FROM tokens JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
    GROUP BY list
)
SELECT customer_orders.*,
       pizza_name || coalesce(' - Exclude ' || excluded.names, '') || coalesce(' - Extra ' || added.names, '')
           AS order_item
FROM customer_orders
LEFT JOIN pizza_names USING (pizza_id)
LEFT JOIN named AS excluded ON excluded.list = exclusions
LEFT JOIN named AS added ON added.list = extras
