SELECT order_id, distance,
       CASE WHEN distance >= 10 THEN 'far' WHEN distance >= 3 THEN 'town' WHEN distance < 3 THEN 'near' END AS zone
FROM runner_orders
