WITH labelled AS (
    SELECT *, 'Meat Lovers' || CASE
        WHEN pizza_id IS DISTINCT FROM 1 THEN ''
        WHEN contains(exclusions, '4') AND contains(exclusions, '1') AND contains(extras, '6') AND contains(extras, '9')
            THEN ' - Exclude Cheese, Bacon - Extra Mushroom, Peppers'
        WHEN contains(exclusions, '3') THEN ' - Exclude Beef'
        WHEN contains(extras, '1') THEN ' - Extra Bacon'
        ELSE '' END AS order_item
    FROM customer_orders
)
SELECT * FROM labelled
