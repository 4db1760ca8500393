"""Calendar expressions for dates and timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_format`, `date_trunc` and `timestamp_diff` first convert a TIMESTAMP_NTZ to the session
time zone, which shifts times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes elapsed from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def hour_label(time: ColumnOrName) -> Column:
    """Return the hour of the day as a zero-padded string, '00' to '23'."""
    return F.lpad(F.hour(time).cast("string"), 2, "0")


def weekday_label(time: ColumnOrName) -> Column:
    """Return the English weekday abbreviation, 'Mon' to 'Sun', regardless of locale."""
    return F.get(F.lit(WEEKDAYS), F.weekday(as_column(time).cast("date")))


def sunday_week(date_col: ColumnOrName) -> Column:
    """Return the week of the year, 0 to 53. Week 1 starts on the first Sunday; earlier days are in week 0."""
    return F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7).cast("int")


def weeks_since(origin: date, date_col: ColumnOrName) -> Column:
    """Return the week offset of `date_col` from `origin`. Week 0 starts at `origin`; earlier weeks are negative."""
    return F.floor(F.datediff(date_col, F.lit(origin)) / 7).cast("int")


def month_index(time: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months map to consecutive integers."""
    date_col = as_column(time).cast("date")
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_start(index: ColumnOrName) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return F.add_months(F.lit(date(1970, 1, 1)), as_column(index))
