"""Order ratings: populating and maintaining the ratings table, and deriving courier ratings from it.

The table has one row per `order_id`. A *submission* is a row of the raw `rating_submissions` feed. Rows with
the same `submission_id` are duplicates, and submissions are ordered by `submitted_at`, then `submission_id`.
"""
