"""Restaurant analytics: customer purchases, spend and loyalty points.

Each `purchases` row is one unit sold, so identical rows are not deduplicated. Unless documented otherwise,
purchases of products that aren't on the menu are excluded, walk-ins (a null `customer_id`) are grouped as one
customer, and ties between products are broken by the lowest `product_id`.
"""
