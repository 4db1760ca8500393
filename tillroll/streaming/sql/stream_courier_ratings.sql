WITH latest AS (
    SELECT runner_id, last(rating ORDER BY submitted_at, submission_id) AS rating
    FROM rating_submissions JOIN runner_orders USING (order_id)
    WHERE rating BETWEEN 1 AND 5 AND pickup_time IS NOT NULL AND runner_id IS NOT NULL
    GROUP BY order_id, runner_id
)
SELECT runner_id, count(*) AS rated_orders, avg(rating) AS avg_rating FROM latest GROUP BY ALL
