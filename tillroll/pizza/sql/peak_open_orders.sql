WITH orders AS (
    SELECT min(order_time) AS order_time, pickup_time, duration
    FROM runner_orders JOIN customer_orders USING (order_id)
    WHERE pickup_time IS NOT NULL
    GROUP BY order_id, pickup_time, duration
), spans AS (
    SELECT false AS riding, order_time AS opens, pickup_time AS closes FROM orders WHERE order_time < pickup_time
    UNION ALL
    SELECT true, pickup_time, pickup_time + to_minutes(duration) FROM orders WHERE duration > 0
), instants AS (
    SELECT opens AS instant FROM spans UNION SELECT date_trunc('hour', opens) FROM spans
), covered AS (
    SELECT instant, count(*) FILTER (NOT riding) AS waits, count(*) FILTER (riding) AS rides
    FROM instants JOIN spans ON opens <= instant AND instant < closes
    GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, max(waits) AS peak_waiting, max(rides) AS peak_riding
FROM covered
GROUP BY hour_start
