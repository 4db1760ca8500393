"""Streaming view of hourly pizza counts."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import hour_start, not_null
from tillroll.session import overridden
from tillroll.sources.incremental import IncrementalTable
from tillroll.streaming.view import StreamingView

# Each state partition writes a file per micro-batch, and the partition count is fixed when a query first starts.
# Only partial aggregates reach the state store, so a few partitions suffice even where batch jobs use thousands.
STATE_PARTITIONS = 8


class HourlyVolume(StreamingView):
    """`total_pizza` per `hour_start` and `pizza_id`, excluding order lines with a null order time or pizza id.

    Running counts are kept in Spark's state store, which grows with the time range rather than the order volume.
    Each batch writes only the counts it updated.
    """

    @cached_property
    def counts(self) -> IncrementalTable:
        """The output table, keyed by hour and pizza."""
        return self._table(
            "counts",
            "hour_start timestamp_ntz, pizza_id bigint, total_pizza bigint",
            _get_latest_counts,
        )

    def source(self) -> DataFrame:
        order_lines = self._stream("customer_orders").where(
            not_null("order_time", "pizza_id")
        )
        by_hour = order_lines.groupBy(
            hour_start("order_time").alias("hour_start"), "pizza_id"
        )
        return by_hour.agg(F.count("*").alias("total_pizza"))

    def start(self, every: str | None = None) -> StreamingQuery:
        with overridden(
            self.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        ):
            return super().start(every)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write_batch(batch, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per hour and pizza. Running counts only increase, so this is the maximum."""
    return counts.groupBy("hour_start", "pizza_id").agg(
        F.max("total_pizza").alias("total_pizza")
    )
