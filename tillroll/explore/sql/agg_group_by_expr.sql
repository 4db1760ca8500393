SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS units FROM purchases GROUP BY ALL
