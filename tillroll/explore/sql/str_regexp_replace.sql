SELECT order_id, extras, string_split(extras, ',')[1] AS first_item,
       substr(extras, length(first_item) + 2) AS other_items
FROM customer_orders
