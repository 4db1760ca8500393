WITH delivered_lines AS (
    SELECT * FROM customer_orders
    WHERE order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time IS NOT NULL)
), counted AS (
    SELECT customer_id, if(exclusions <> '', 1, 0) + if(extras <> '', 1, 0) AS filled_lists FROM delivered_lines
)
SELECT customer_id,
       count(*) FILTER (filled_lists < 2) AS is_change, count(*) FILTER (filled_lists = 2) AS is_notchange,
       count(*) FILTER (filled_lists > 0) AS is_change_as_asked,
       count(*) FILTER (filled_lists = 0) AS is_notchange_as_asked
FROM counted
GROUP BY customer_id
