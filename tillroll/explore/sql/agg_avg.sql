SELECT runner_id, avg(distance::DOUBLE) AS avg_distance, avg(duration) AS avg_duration FROM runner_orders GROUP BY ALL
