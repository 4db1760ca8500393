WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
)
SELECT plan_name, count(*) FILTER (n = 1) AS started, count(DISTINCT customer_id) AS reached,
       count(*) FILTER (n = last_n) AS ended
FROM (SELECT *, max(n) OVER (PARTITION BY customer_id) AS last_n FROM changes)
GROUP BY plan_name
