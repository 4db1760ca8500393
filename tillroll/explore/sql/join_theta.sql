SELECT submission_id, sent.order_id, sent.rating, kept.rating AS stored_rating
FROM rating_submissions AS sent JOIN rating_table AS kept
    ON kept.order_id = sent.order_id AND kept.rating <> sent.rating
