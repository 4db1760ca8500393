WITH bought AS (
    SELECT customer_id, order_date, product_id, price::BIGINT AS price, order_date - joindate AS day
    FROM members JOIN purchases USING (customer_id) JOIN menu USING (product_id)
)
SELECT customer_id,
       sum(price * if(day IS NOT NULL AND (product_id = 1 OR day BETWEEN 0 AND 7), 20, 10))::BIGINT AS points,
       coalesce(
           sum(price * if(product_id = 1 OR day BETWEEN 0 AND 6, 20, 10)) FILTER (order_date <= DATE '2021-01-31'), 0
       )::BIGINT AS points_as_asked
FROM bought
GROUP BY customer_id
