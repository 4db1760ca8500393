WITH cleaned AS (
    SELECT pizza_id, replace(coalesce(exclusions, ''), ' ', '') AS exclusions,
           replace(coalesce(extras, ''), ' ', '') AS extras
    FROM customer_orders
)
SELECT pizza_id, exclusions, extras, count(*) AS approx_lines
FROM cleaned
WHERE pizza_id IS NOT NULL AND exclusions || extras <> ''
GROUP BY pizza_id, exclusions, extras
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
