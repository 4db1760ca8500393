WITH delivered_lines AS (
    SELECT * FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL)
), all_items AS (
    SELECT unnest(string_split(extras, ',')) AS item FROM customer_orders
), delivered_items AS (
    SELECT unnest(string_split(extras, ',')) AS item FROM delivered_lines
)
SELECT sum(if(pizza_id = 1, 10, 12))::BIGINT + (SELECT count(*) FROM all_items) AS total_money,
       sum(if(pizza_id = 1, 12, 10))::BIGINT + (SELECT count(*) FROM delivered_items WHERE trim(item, ' ') <> '')
           AS total_money_as_asked
FROM delivered_lines
