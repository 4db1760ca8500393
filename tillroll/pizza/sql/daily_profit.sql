WITH priced AS (
    SELECT min(order_time)::DATE AS order_date, sum(if(pizza_id = 1, 12, 10)) AS pizzas,
           coalesce(sum(len([item FOR item IN string_split(extras, ',') IF trim(item, ' ') <> ''])), 0) AS added,
           0.30 * coalesce(distance, 0) AS pay
    FROM runner_orders JOIN customer_orders USING (order_id)
    WHERE pickup_time IS NOT NULL
    GROUP BY order_id, distance
), daily AS (
    SELECT order_date, count(*) AS total_orders, sum(pizzas)::BIGINT AS pizza_money,
           sum(added)::BIGINT AS extras_money, sum(pay)::DECIMAL(18, 2) AS courier_pay,
           (pizza_money + extras_money - courier_pay)::DECIMAL(18, 2) AS profit
    FROM priced
    GROUP BY order_date
)
SELECT *, (sum(profit) OVER (ORDER BY order_date NULLS FIRST))::DECIMAL(18, 2) AS running_profit FROM daily
