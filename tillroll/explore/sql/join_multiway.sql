SELECT product_id, customer_id, order_date, joindate, product_name, price
FROM members JOIN purchases USING (customer_id) JOIN menu USING (product_id)
