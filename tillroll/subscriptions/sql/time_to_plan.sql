WITH changes AS (
    SELECT customer_id, plan_name, start_time::DATE AS day FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND plan_name IS NOT NULL
), followed AS (
    SELECT plan_name, taken IS NOT NULL AS took, coalesce(taken, (SELECT max(day) FROM changes)) - signup AS days
    FROM (SELECT customer_id, min(day) AS signup FROM changes GROUP BY ALL)
    CROSS JOIN (SELECT DISTINCT plan_name FROM changes)
    LEFT JOIN (SELECT customer_id, plan_name, min(day) AS taken FROM changes GROUP BY ALL)
        USING (customer_id, plan_name)
), daily AS (
    SELECT plan_name, days, count(*) FILTER (took) AS reached,
           sum(count(*)) OVER (PARTITION BY plan_name ORDER BY days DESC)::BIGINT AS at_risk
    FROM followed GROUP BY plan_name, days
)
SELECT plan_name, days::INTEGER AS days_since_signup, at_risk, reached,
       1 - product(1 - reached / at_risk) OVER (PARTITION BY plan_name ORDER BY days) AS share_reached
FROM daily WHERE reached > 0
