SELECT order_id, 'ordered' AS event, order_time AS event_time FROM customer_orders
UNION ALL
SELECT order_id, 'picked_up', pickup_time FROM runner_orders WHERE pickup_time IS NOT NULL
