SELECT order_id, rating FROM rating_table
