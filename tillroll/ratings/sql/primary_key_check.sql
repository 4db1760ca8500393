SELECT order_id, count(DISTINCT stored) AS stored_rows, count(*) AS incoming_rows,
       CASE WHEN order_id IS NULL THEN 'null_key' WHEN stored_rows = 1 THEN 'already_stored' ELSE 'repeated_key' END
           AS violation
FROM rating_submissions LEFT JOIN (SELECT order_id, true AS stored FROM rating_table) USING (order_id)
GROUP BY order_id
HAVING order_id IS NULL OR stored_rows + incoming_rows > 1
