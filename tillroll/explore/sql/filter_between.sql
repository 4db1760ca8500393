SELECT * FROM rating_submissions WHERE rating < 1 OR rating > 5
