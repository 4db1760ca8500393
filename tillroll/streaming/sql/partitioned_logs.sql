WITH logged AS (
    SELECT 'purchases' AS table_name, order_date AS partition_date, NULL::BIGINT AS partition_id FROM purchases
    UNION ALL SELECT 'customer_orders', NULL, pizza_id FROM customer_orders
    UNION ALL SELECT 'runner_orders', date_trunc('month', pickup_time)::DATE, NULL FROM runner_orders
    UNION ALL SELECT 'rating_submissions', date_trunc('month', submitted_at)::DATE, NULL FROM rating_submissions
    UNION ALL SELECT 'subscriptions', date_trunc('month', start_time)::DATE, NULL FROM subscriptions
)
SELECT table_name, partition_date, partition_id, count(*) AS batch_rows, count(*) AS stream_rows
FROM logged
GROUP BY ALL
