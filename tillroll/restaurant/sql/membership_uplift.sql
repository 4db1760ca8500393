WITH bought AS (
    SELECT customer_id, order_date, price FROM purchases JOIN menu USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), outside AS (
    SELECT * FROM bought ANTI JOIN members USING (customer_id)
), member_weeks AS (
    SELECT customer_id, week::INT AS week, joindate + 7 * week::INT AS first_day
    FROM (SELECT *, unnest(range(-8, 8)) AS week FROM members)
    WHERE joindate - 56 >= (SELECT min(order_date) FROM bought) AND joindate + 55 <= (SELECT max(order_date) FROM bought)
), weekly AS (
    SELECT week AS weeks_from_joining, count(*) AS total_members,
           avg((SELECT coalesce(sum(price), 0) FROM bought
                WHERE customer_id = member_weeks.customer_id AND order_date BETWEEN first_day AND first_day + 6
           )) AS member_spend,
           avg((SELECT coalesce(sum(price), 0) FROM outside WHERE order_date BETWEEN first_day AND first_day + 6))
               / (SELECT nullif(count(DISTINCT customer_id), 0) FROM outside) AS baseline_spend
    FROM member_weeks
    GROUP BY week
)
SELECT *, member_spend - baseline_spend
              - avg(member_spend - baseline_spend) FILTER (weeks_from_joining < 0) OVER () AS uplift
FROM weekly
