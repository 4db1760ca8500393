SELECT year(order_date)::INT AS order_year, strftime(order_date, '%U')::INT AS order_week, count(*) AS units
FROM purchases
GROUP BY ALL
