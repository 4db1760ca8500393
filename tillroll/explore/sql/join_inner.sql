SELECT product_id, customer_id, order_date, product_name, price FROM purchases JOIN menu USING (product_id)
