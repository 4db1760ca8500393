"""Skew-tolerant sessionization of events that have a start and an end time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sequences import OrderedGroups, preceding_max, running_sum


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    end: str,
    gap: timedelta,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per session: `keys`, a 1-based `session` number, `start`, `end`, the time `covered`, and `aggs`.

    `order` must begin with the event's start time and be unique within each key. Start and `end` must be non-null.
    An event opens a new session if it starts more than `gap` after all earlier events have ended, so a long event
    keeps its session open across the shorter ones it contains. `covered` counts overlapping time once. A hot key is
    sorted in slices that carry over only their latest end time and session count, and a session may span any number
    of slices.
    """
    start = F.col(order[0])
    previous_max_end = F.col("_ended_before")
    is_new_session = F.coalesce(start - previous_max_end > F.lit(gap), F.lit(True))
    added_coverage = F.greatest(
        F.col(end) - F.greatest(start, previous_max_end), F.lit(timedelta(0))
    )
    groups = (
        OrderedGroups.of(events, keys, order)
        .with_columns(_ended_before=preceding_max(end))
        .with_columns(session=running_sum(is_new_session.cast("bigint")))
    )
    return groups.rows.groupBy(*keys, "session").agg(
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        F.sum(added_coverage).alias("covered"),
        *aggs
    )
