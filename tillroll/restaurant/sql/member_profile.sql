WITH bought AS (
    SELECT * FROM purchases JOIN menu USING (product_id)
), favourites AS (
    SELECT customer_id, first(product_id ORDER BY units DESC, product_id) AS favourite
    FROM (SELECT customer_id, product_id, count(*) AS units FROM bought GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, joindate,
       coalesce(sum(price) FILTER (order_date < joindate), 0)::BIGINT AS spend_before,
       coalesce(sum(price) FILTER (order_date = joindate), 0)::BIGINT AS spend_on,
       coalesce(sum(price) FILTER (order_date > joindate), 0)::BIGINT AS spend_after,
       coalesce(sum(price) FILTER (order_date IS NULL OR joindate IS NULL), 0)::BIGINT AS spend_undated,
       count(DISTINCT order_date) AS visit_days, max(order_date) AS last_visit,
       any_value(favourite) AS favourite_product_id
FROM members LEFT JOIN bought USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, joindate
