"""Subscription analytics: how customers move between plans.

Each `subscriptions` row is a *plan change*. Changes with a null customer, start time or plan are excluded,
and each customer's changes are ordered by `start_time`, then `change_id`. Plan names are matched exactly, and
a cancellation is recorded as the plan 'churn'.
"""
