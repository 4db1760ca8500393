SELECT strftime(registration_date, '%U')::INT AS weeks, count(*) AS total_runners FROM runners GROUP BY ALL
