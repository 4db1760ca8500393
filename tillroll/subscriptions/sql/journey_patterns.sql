WITH steps AS (
    SELECT * FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
    QUALIFY plan_name IS DISTINCT FROM lag(plan_name) OVER (PARTITION BY customer_id ORDER BY start_time, change_id)
)
SELECT path, count(*) AS customers
FROM (SELECT string_agg(plan_name, ' > ' ORDER BY start_time, change_id) AS path FROM steps GROUP BY customer_id)
GROUP BY path
