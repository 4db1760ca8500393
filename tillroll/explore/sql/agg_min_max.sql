SELECT customer_id, min(order_date) AS first_visit, max(order_date) AS last_visit,
       (last_visit - first_visit)::INT AS days_between
FROM purchases
GROUP BY customer_id
