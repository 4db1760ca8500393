WITH winners AS (
    SELECT order_id, last(rating ORDER BY submitted_at, submission_id)::TINYINT AS rating
    FROM rating_submissions
    WHERE order_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY order_id
)
SELECT order_id, rating, 'inserted' AS action FROM winners ANTI JOIN rating_table USING (order_id)
UNION ALL
SELECT order_id, rating, 'unchanged' FROM rating_table ANTI JOIN winners USING (order_id)
UNION ALL
SELECT order_id, winners.rating, if(winners.rating = rating_table.rating, 'unchanged', 'updated')
FROM winners JOIN rating_table USING (order_id)
