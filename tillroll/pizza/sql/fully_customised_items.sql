WITH delivered_lines AS (
    SELECT * FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL)
)
SELECT sum(if(exclusions || extras IS NULL, 0, 1))::BIGINT AS total_pizzas,
       sum(if(exclusions <> '' AND extras <> '', 1, 0))::BIGINT AS total_pizzas_as_asked
FROM delivered_lines
