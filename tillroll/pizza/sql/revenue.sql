WITH delivered_lines AS (
    SELECT * FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL)
)
SELECT sum(if(pizza_id = 1, 10, 12))::BIGINT AS total_money,
       sum(if(pizza_id = 1, 12, 10))::BIGINT AS total_money_as_asked
FROM delivered_lines
