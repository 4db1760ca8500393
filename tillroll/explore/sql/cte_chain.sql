WITH daily AS (
    SELECT order_date, sum(price)::BIGINT AS takings
    FROM purchases JOIN menu USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, earlier.takings AS takings_week_before
FROM daily AS today LEFT JOIN daily AS earlier ON earlier.order_date = today.order_date - 7
