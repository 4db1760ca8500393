SELECT floor((registration_date - DATE '2021-01-01') / 7)::INT AS weeks, count(*) AS total_runners
FROM runners
GROUP BY ALL
