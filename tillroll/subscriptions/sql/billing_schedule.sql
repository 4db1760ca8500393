WITH steps AS (
    SELECT * FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
    QUALIFY plan_name IS DISTINCT FROM lag(plan_name) OVER (PARTITION BY customer_id ORDER BY start_time, change_id)
), periods AS (
    SELECT *, lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS next_start FROM steps
), anniversaries AS (
    SELECT *, start_time + to_months(elapsed::INT) AS due_time
    FROM (SELECT *, unnest(range(date_diff('month', start_time, TIMESTAMP '2022-01-01'))) AS elapsed FROM periods)
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY due_time) AS charge_number, plan_name, due_time
FROM anniversaries
WHERE (plan_name IN ('basic monthly', 'pro monthly') OR plan_name = 'pro annual' AND elapsed % 12 = 0)
  AND (next_start IS NULL OR due_time < next_start)
