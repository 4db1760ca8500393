WITH visits AS (
    SELECT customer_id, order_date, count(*) AS items, sum(price)::BIGINT AS amount
    FROM purchases JOIN menu USING (product_id)
    GROUP BY ALL
)
SELECT visits.*, joindate
FROM members ASOF JOIN visits ON members.customer_id = visits.customer_id AND joindate > order_date
