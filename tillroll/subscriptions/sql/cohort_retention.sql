WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
), months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_time)), date_trunc('month', max(start_time)), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM changes
), held AS (
    SELECT customer_id, month_start, arg_max(plan_name, n) AS plan_name
    FROM months JOIN changes ON start_time < month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, count(*) AS cohort_size,
       count(*) FILTER (plan_name NOT IN ('trial', 'churn')) AS paying, paying / cohort_size AS retention
FROM (SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM held)
GROUP BY cohort_month, month_start
