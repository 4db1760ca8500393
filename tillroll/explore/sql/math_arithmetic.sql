SELECT order_id, duration / nullif(distance::DOUBLE, 0) AS minutes_per_km,
       duration - (5 + distance::DOUBLE * 3) AS overrun
FROM runner_orders
