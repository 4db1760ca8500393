-- Follows where each plan's subscribers are expected to be, one month at a time.
WITH RECURSIVE changes AS (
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
), chances AS MATERIALIZED (
    SELECT here, there, count(*) / sum(count(*)) OVER (PARTITION BY here) AS chance
    FROM (
        SELECT plan_name AS here, lead(plan_name) OVER (PARTITION BY customer_id ORDER BY month_start) AS there
        FROM held
    )
    WHERE here <> 'churn' AND there IS NOT NULL
    GROUP BY here, there
), spread AS (
    SELECT DISTINCT here AS plan_name, 0 AS months_ahead, here, 1::DOUBLE AS share FROM chances
    UNION ALL
    SELECT plan_name, months_ahead + 1, coalesce(there, here), sum(share * coalesce(chance, 1))
    FROM spread LEFT JOIN chances USING (here)
    WHERE months_ahead < 24
    GROUP BY 1, 2, 3
)
SELECT plan_name, months_ahead, sum(if(here = 'churn', share, 0)) AS churn_probability
FROM spread
WHERE months_ahead > 0
GROUP BY ALL
