WITH rides AS (
    SELECT *, pickup_time + to_minutes(greatest(coalesce(duration, 0), 0)) AS ride_end
    FROM runner_orders WHERE pickup_time IS NOT NULL AND runner_id IS NOT NULL
), followed AS (
    SELECT *, max(ride_end) OVER (
        PARTITION BY runner_id ORDER BY pickup_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS ended
    FROM rides
), numbered AS (
    SELECT *, count(*) FILTER (ended IS NULL OR pickup_time > ended + INTERVAL 60 MINUTE)
        OVER (PARTITION BY runner_id ORDER BY pickup_time, order_id) AS shift_number
    FROM followed
)
SELECT runner_id, shift_number, min(pickup_time) AS shift_start, max(ride_end) AS shift_end, count(*) AS deliveries,
       sum(greatest(epoch_us(ride_end) - epoch_us(greatest(pickup_time, ended)), 0)) / 60e6 AS riding_minutes,
       (0.30 * sum(coalesce(distance, 0)))::DECIMAL(18, 2) AS pay
FROM numbered
GROUP BY runner_id, shift_number
