SELECT floor(distance)::INT AS whole_km, count(*) AS dispatches FROM runner_orders GROUP BY ALL
