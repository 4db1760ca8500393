WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, change_id) AS n
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
), runs AS (
    SELECT customer_id, plan_name, min(n) AS first_n, min(start_time) AS valid_from
    FROM (SELECT *, n - row_number() OVER (PARTITION BY customer_id, plan_name ORDER BY n) AS run FROM changes)
    GROUP BY customer_id, plan_name, run
)
SELECT customer_id, row_number() OVER in_order AS period_number, plan_name, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM runs
WINDOW in_order AS (PARTITION BY customer_id ORDER BY first_n)
