WITH counts (table_name, column_name, row_count, filled_count, empty_count) AS (
    SELECT 'purchases', 'customer_id', count(*), count(customer_id), 0 FROM purchases
    UNION ALL SELECT 'purchases', 'order_date', count(*), count(order_date), 0 FROM purchases
    UNION ALL SELECT 'purchases', 'product_id', count(*), count(product_id), 0 FROM purchases
    UNION ALL SELECT 'menu', 'product_id', count(*), count(product_id), 0 FROM menu
    UNION ALL SELECT 'menu', 'product_name', count(*), count(product_name),
                     count(*) FILTER (product_name = '') FROM menu
    UNION ALL SELECT 'menu', 'price', count(*), count(price), 0 FROM menu
    UNION ALL SELECT 'members', 'customer_id', count(*), count(customer_id), 0 FROM members
    UNION ALL SELECT 'members', 'joindate', count(*), count(joindate), 0 FROM members
    UNION ALL SELECT 'customer_orders', 'order_id', count(*), count(order_id), 0 FROM customer_orders
    UNION ALL SELECT 'customer_orders', 'customer_id', count(*), count(customer_id), 0 FROM customer_orders
    UNION ALL SELECT 'customer_orders', 'pizza_id', count(*), count(pizza_id), 0 FROM customer_orders
    UNION ALL SELECT 'customer_orders', 'exclusions', count(*), count(exclusions),
                     count(*) FILTER (exclusions = '') FROM customer_orders
    UNION ALL SELECT 'customer_orders', 'extras', count(*), count(extras),
                     count(*) FILTER (extras = '') FROM customer_orders
    UNION ALL SELECT 'customer_orders', 'order_time', count(*), count(order_time), 0 FROM customer_orders
    UNION ALL SELECT 'runner_orders', 'order_id', count(*), count(order_id), 0 FROM runner_orders
    UNION ALL SELECT 'runner_orders', 'runner_id', count(*), count(runner_id), 0 FROM runner_orders
    UNION ALL SELECT 'runner_orders', 'pickup_time', count(*), count(pickup_time), 0 FROM runner_orders
    UNION ALL SELECT 'runner_orders', 'distance', count(*), count(distance), 0 FROM runner_orders
    UNION ALL SELECT 'runner_orders', 'duration', count(*), count(duration), 0 FROM runner_orders
    UNION ALL SELECT 'runners', 'runner_id', count(*), count(runner_id), 0 FROM runners
    UNION ALL SELECT 'runners', 'registration_date', count(*), count(registration_date), 0 FROM runners
    UNION ALL SELECT 'pizza_names', 'pizza_id', count(*), count(pizza_id), 0 FROM pizza_names
    UNION ALL SELECT 'pizza_names', 'pizza_name', count(*), count(pizza_name),
                     count(*) FILTER (pizza_name = '') FROM pizza_names
    UNION ALL SELECT 'pizza_recipes', 'pizza_id', count(*), count(pizza_id), 0 FROM pizza_recipes
    UNION ALL SELECT 'pizza_recipes', 'toppings', count(*), count(toppings),
                     count(*) FILTER (toppings = '') FROM pizza_recipes
    UNION ALL SELECT 'pizza_toppings', 'topping_id', count(*), count(topping_id), 0 FROM pizza_toppings
    UNION ALL SELECT 'pizza_toppings', 'topping_name', count(*), count(topping_name),
                     count(*) FILTER (topping_name = '') FROM pizza_toppings
    UNION ALL SELECT 'rating_table', 'order_id', count(*), count(order_id), 0 FROM rating_table
    UNION ALL SELECT 'rating_table', 'rating', count(*), count(rating), 0 FROM rating_table
    UNION ALL SELECT 'rating_submissions', 'submission_id', count(*), count(submission_id), 0 FROM rating_submissions
    UNION ALL SELECT 'rating_submissions', 'order_id', count(*), count(order_id), 0 FROM rating_submissions
    UNION ALL SELECT 'rating_submissions', 'rating', count(*), count(rating), 0 FROM rating_submissions
    UNION ALL SELECT 'rating_submissions', 'submitted_at', count(*), count(submitted_at), 0 FROM rating_submissions
    UNION ALL SELECT 'subscriptions', 'change_id', count(*), count(change_id), 0 FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'customer_id', count(*), count(customer_id), 0 FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'start_time', count(*), count(start_time), 0 FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'plan_name', count(*), count(plan_name),
                     count(*) FILTER (plan_name = '') FROM subscriptions
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count, empty_count FROM counts
