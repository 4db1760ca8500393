SELECT * FROM customer_orders WHERE len([item FOR item IN string_split(extras, ',') IF trim(item, ' ') <> '']) > 1
