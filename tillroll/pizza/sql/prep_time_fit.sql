WITH deliveries AS (
    SELECT order_id, runner_id, pickup_time, distance, duration,
           min(customer_id) AS customer_id, min(order_time) AS order_time, count(pizza_id) AS total_pizza,
           date_sub('minute', min(order_time), pickup_time) AS delay
    FROM runner_orders JOIN customer_orders USING (order_id)
    WHERE pickup_time IS NOT NULL
    GROUP BY order_id, runner_id, pickup_time, distance, duration
)
SELECT count(*) AS total_orders,
       if(count(DISTINCT total_pizza) > 1, regr_slope(delay, total_pizza), NULL) AS slope,
       if(count(DISTINCT total_pizza) > 1, regr_intercept(delay, total_pizza), NULL) AS intercept,
       if(count(DISTINCT total_pizza) > 1 AND count(DISTINCT delay) > 1, corr(delay, total_pizza), NULL) AS correlation
FROM deliveries
WHERE delay IS NOT NULL
