WITH placed AS (
    SELECT customer_id, if(order_date < joindate, 'before', 'from') AS side, product_id, order_date,
           (order_date - joindate)::INT AS days_from_joining, count(*) AS units
    FROM members JOIN purchases USING (customer_id)
    WHERE order_date IS NOT NULL AND joindate IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM placed
WINDOW one_side AS (PARTITION BY customer_id, side)
QUALIFY order_date = if(side = 'before', max(order_date) OVER one_side, min(order_date) OVER one_side)
