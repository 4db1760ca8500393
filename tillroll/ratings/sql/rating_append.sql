WITH submissions AS (SELECT DISTINCT * FROM rating_submissions)
SELECT submission_id, order_id, rating, CASE
    WHEN order_id IS NULL THEN 'null_key'
    WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
    WHEN order_id IN (SELECT order_id FROM rating_table) THEN 'already_stored'
    WHEN count_if(rating BETWEEN 1 AND 5) OVER (PARTITION BY order_id ORDER BY submitted_at, submission_id) > 1
        THEN 'repeated_key'
    ELSE 'inserted' END AS outcome
FROM submissions
