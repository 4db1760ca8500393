WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
), gone AS (
    SELECT arg_max(plan_name, n) FILTER (plan_name <> 'churn') AS prior_plan
    FROM changes
    GROUP BY customer_id HAVING arg_max(plan_name, n) = 'churn'
)
SELECT prior_plan, count(*) AS customers FROM gone GROUP BY ALL
