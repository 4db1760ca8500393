WITH delivered_lines AS (
    SELECT * FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL)
), pay AS (
    SELECT 0.30 * sum(distance) AS recorded, 0.30 * sum(distance) FILTER (pickup_time IS NOT NULL) AS delivered
    FROM runner_orders
)
SELECT (sum(if(pizza_id = 1, 10, 12))::BIGINT - (SELECT recorded FROM pay))::DECIMAL(18, 2) AS leftover_money,
       (sum(if(pizza_id = 1, 12, 10))::BIGINT - (SELECT delivered FROM pay))::DECIMAL(18, 2) AS leftover_money_as_asked
FROM delivered_lines
