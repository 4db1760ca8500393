WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
)
SELECT customer_id, arg_min(plan_name, n) AS first_plan, arg_max(plan_name, n) AS last_plan,
       string_agg(plan_name, ' > ' ORDER BY n) AS path
FROM changes
GROUP BY customer_id
