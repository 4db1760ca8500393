SELECT runner_id, ((200 * count(pickup_time) + count(*)) // (2 * count(*)))::INT AS delivery_percentage
FROM runner_orders
GROUP BY ALL
