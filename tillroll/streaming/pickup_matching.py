"""Streaming join of order lines with courier pickups."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import minutes_between, not_null
from tillroll.operators.pruning import prune_for_join
from tillroll.operators.sizes import fits_broadcast
from tillroll.operators.skew import LookupJoin, join_skewed
from tillroll.pizza.facts import filter_delivered, is_delivered
from tillroll.session import cached
from tillroll.sources.incremental import IncrementalTable
from tillroll.streaming.view import StreamingView, make_sum_merger

MAX_WAIT_MINUTES = 120

_PICKUP_SCHEMA = "order_id bigint, runner_id bigint, pickup_time timestamp_ntz"
_LINE_SCHEMA = "order_time timestamp_ntz, total_pizza bigint"


class PickupMatching(StreamingView):
    """Each order's pickup, earliest order time, delay and pizza count, over lines placed up to two hours before pickup.

    Either side may arrive arbitrarily late, so Spark's stream-stream join would keep every row in its state
    store indefinitely and process all lines of an order in one task. This view keeps the join state in two Parquet
    tables instead: all pickups, and only the lines that arrived before their pickup. An order is picked up once, so
    each line is matched exactly once: either on arrival or in the batch that contains its pickup.
    """

    @cached_property
    def pickups(self) -> IncrementalTable:
        """The state table of all pickups received so far."""
        return self._table("pickups", _PICKUP_SCHEMA)

    @cached_property
    def early_lines(self) -> IncrementalTable:
        """Lines buffered until their pickup arrives, per order and order time. Compaction evicts matched lines."""
        return self._table("early_lines", f"order_id bigint, {_LINE_SCHEMA}")

    @cached_property
    def matches(self) -> IncrementalTable:
        """The output table, keyed by order."""
        return self._table(
            "matches", f"{_PICKUP_SCHEMA}, {_LINE_SCHEMA}", _merge_matches
        )

    def source(self) -> DataFrame:
        lines = self._stream("customer_orders").where(not_null("order_time"))
        lines = lines.select(
            "order_id",
            "order_time",
            F.isnotnull("pizza_id").cast("bigint").alias("total_pizza"),
        )
        pickups = filter_delivered(self._stream("runner_orders")).select(
            *self.pickups.schema.names
        )
        return lines.unionByName(pickups, allowMissingColumns=True)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_pickups = batch.where(is_delivered()).select(*self.pickups.schema.names)
        new_lines = batch.where(~is_delivered()).select(*self.early_lines.schema.names)
        self.pickups.write_batch(new_pickups, batch_id)

        # Only the on-disk size shows whether the pickups can be broadcast. If they can't, avoid rereading the new ones.
        pickups = self.pickups.read(before=batch_id + 1)
        if not fits_broadcast(pickups):
            pickups = self.pickups.read(before=batch_id).unionByName(new_pickups)

        def join_pickups(lines: DataFrame, how: LookupJoin) -> DataFrame:
            return join_skewed(
                lines, prune_for_join(pickups, lines, "order_id"), "order_id", how
            )

        buffered_lines = prune_for_join(
            self.early_lines.read(before=batch_id), new_pickups, "order_id"
        )
        buffered_matches = join_skewed(buffered_lines, new_pickups, "order_id")
        with cached(join_pickups(new_lines, "left")) as joined_lines:
            unmatched_lines = make_sum_merger("order_id", "order_time")(
                joined_lines.where(~is_delivered()).select(*new_lines.columns)
            )
            self.early_lines.write_batch(
                unmatched_lines,
                batch_id,
                still_needed=lambda lines: join_pickups(lines, "left_anti"),
            )

            deadline = F.col("order_time") + F.make_dt_interval(
                mins=F.lit(MAX_WAIT_MINUTES)
            )
            is_within_window = F.col("pickup_time").between(
                F.col("order_time"), deadline
            )
            self.matches.upsert(
                joined_lines.unionByName(buffered_matches).where(is_within_window),
                batch_id,
            )

    def read(self) -> DataFrame:
        delay = minutes_between("order_time", "pickup_time").alias("delay_minutes")
        return self.matches.read().select(
            "order_id", "runner_id", "order_time", "pickup_time", delay, "total_pizza"
        )


def _merge_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("order_id", "runner_id", "pickup_time").agg(
        F.min("order_time").alias("order_time"),
        F.sum("total_pizza").alias("total_pizza"),
    )
