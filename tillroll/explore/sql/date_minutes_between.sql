SELECT submission_id, order_id, date_sub('minute', pickup_time, submitted_at) AS minutes_to_rating
FROM rating_submissions JOIN runner_orders USING (order_id)
WHERE pickup_time IS NOT NULL
