WITH lists AS (
    SELECT order_id, pizza_id, 'exclusions' AS list_name, coalesce(string_split(exclusions, ','), [NULL]) AS items
    FROM customer_orders
    UNION ALL
    SELECT order_id, pizza_id, 'extras', coalesce(string_split(extras, ','), [NULL]) FROM customer_orders
), tokens AS (
    SELECT order_id, pizza_id, list_name, generate_subscripts(items, 1) AS n, trim(unnest(items), ' ') AS token
    FROM lists
)
SELECT order_id, pizza_id, list_name, if(token IS NULL, NULL, n)::INT AS token_number, token, topping_id
FROM tokens LEFT JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
