"""Analyses of the pizza delivery service: orders, couriers, ingredients and finances.

An *order line* is a `customer_orders` row and represents one pizza, so duplicate rows are all counted. A *dispatch*
is an order's `runner_orders` row, and the order is *delivered* if its dispatch has a `pickup_time`. Unless a function
says otherwise, null is treated as a single customer or courier, and ties between toppings are broken by the lowest
`topping_id`.
"""
