"""Streaming view of each subscriber's current plan."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_per_group
from tillroll.sources.incremental import IncrementalTable
from tillroll.streaming.view import StreamingView
from tillroll.subscriptions.journeys import (
    CHANGE_ORDER_COLUMNS,
    filter_complete_changes,
    sortable_change_struct,
)

_STATE_SCHEMA = """
    customer_id bigint,
    latest array<struct<start_time timestamp_ntz, change_id bigint, plan_name string>>,
    total_changes bigint
"""


class CurrentPlan(StreamingView):
    """Each customer's current plan and its start time, previous plan, and number of plan changes.

    State holds only the two latest changes per customer. A late-arriving change always increments the count,
    and replaces one of the two if it is more recent.
    """

    @cached_property
    def subscribers(self) -> IncrementalTable:
        """The output table, keyed by customer."""
        return self._table("subscribers", _STATE_SCHEMA, _merge_latest_two_changes)

    def source(self) -> DataFrame:
        return filter_complete_changes(self._stream("subscriptions")).select(
            "customer_id",
            F.array(sortable_change_struct()).alias("latest"),
            F.lit(1).alias("total_changes"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.subscribers.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        current = F.get("latest", 0)
        previous = F.get("latest", 1)
        return self.subscribers.read().select(
            "customer_id",
            current["plan_name"].alias("plan_name"),
            current["start_time"].alias("start_time"),
            previous["plan_name"].alias("previous_plan"),
            "total_changes",
        )


def _merge_latest_two_changes(subscribers: DataFrame) -> DataFrame:
    changes = subscribers.select("customer_id", F.inline("latest"))
    latest_changes = (
        top_per_group(
            changes,
            ["customer_id"],
            [F.desc(name) for name in CHANGE_ORDER_COLUMNS],
            k=2,
        )
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(sortable_change_struct()), asc=False).alias(
                "latest"
            )
        )
    )
    change_counts = subscribers.groupBy("customer_id").agg(
        F.sum("total_changes").alias("total_changes")
    )
    return latest_changes.join(change_counts, "customer_id")
