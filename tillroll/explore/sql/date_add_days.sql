SELECT customer_id, joindate, joindate + 7 AS last_bonus_date FROM members
