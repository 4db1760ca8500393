WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
)
SELECT customer_id, plan_name, start_time,
       lag(plan_name) OVER (PARTITION BY customer_id ORDER BY n) AS previous_plan, n AS total_changes
FROM changes
QUALIFY n = max(n) OVER (PARTITION BY customer_id)
