WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
)
SELECT earlier.plan_name AS from_plan, later.plan_name AS to_plan, count(DISTINCT later.customer_id) AS customers
FROM changes AS earlier JOIN changes AS later ON later.customer_id = earlier.customer_id AND later.n = earlier.n + 1
WHERE earlier.plan_name <> later.plan_name
GROUP BY ALL
