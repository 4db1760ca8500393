"""Column expressions. All use built-in Spark functions, avoiding Python UDF overhead."""

from tillroll.functions.columns import not_null, varies
from tillroll.functions.dates import (
    hour_label,
    hour_start,
    minutes_between,
    month_index,
    month_start,
    sunday_week,
    weekday_label,
    weeks_since,
)
from tillroll.functions.lists import (
    filled_item_count,
    item_count,
    list_items,
    listed_ids,
    token_id,
)
from tillroll.functions.numbers import (
    draw_int,
    exact_mean,
    money,
    nearest_quotient,
    whole_percent,
)
from tillroll.functions.text import is_blank, ordered_concat, ordered_list

__all__ = [
    "draw_int",
    "exact_mean",
    "filled_item_count",
    "hour_label",
    "hour_start",
    "is_blank",
    "item_count",
    "list_items",
    "listed_ids",
    "minutes_between",
    "money",
    "month_index",
    "month_start",
    "nearest_quotient",
    "not_null",
    "ordered_concat",
    "ordered_list",
    "sunday_week",
    "token_id",
    "varies",
    "weekday_label",
    "weeks_since",
    "whole_percent",
]
