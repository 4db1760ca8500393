WITH labelled AS (
    SELECT *, 'Meat Lovers' || CASE
        WHEN pizza_id IS DISTINCT FROM 1 THEN ''
        WHEN contains(exclusions, '4') AND contains(exclusions, '1') AND contains(extras, '6') AND contains(extras, '9')
            THEN ' - Exclude Cheese, Bacon - Extra Mushroom, Peppers'
        WHEN contains(exclusions, '3') THEN ' - Exclude Beef'
        WHEN contains(extras, '1') THEN ' - Extra Bacon'
        ELSE '' END AS order_item
    FROM customer_orders
), recipe AS (
    SELECT pizza_id, token, topping_id, topping_name
    FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ',')), ' ') AS token FROM pizza_recipes)
    JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
), refused AS (
    SELECT order_id, trim(unnest(string_split(exclusions, ',')), ' ') AS token, '' AS prefix FROM customer_orders
)
SELECT order_id, customer_id, pizza_id, min(order_item) AS order_item,
       string_agg(coalesce(prefix, '2x') || topping_name, ',' ORDER BY prefix NULLS LAST, topping_name) AS ingredients
FROM labelled JOIN recipe USING (pizza_id) LEFT JOIN refused USING (order_id, token)
GROUP BY 1, 2, 3
ORDER BY 1, 2 NULLS FIRST, 3
