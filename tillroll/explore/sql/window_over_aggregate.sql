WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, product_id, count(*) AS units
    FROM purchases JOIN menu USING (product_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY units DESC, product_id)::INT AS place FROM sold
