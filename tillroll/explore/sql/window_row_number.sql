WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
)
SELECT change_id, customer_id, start_time, plan_name, n AS change_number FROM changes
