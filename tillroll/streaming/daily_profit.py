"""Streaming view of daily revenue, courier pay and profit."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import filled_item_count
from tillroll.operators.pruning import prune_for_join
from tillroll.pizza.facts import MEAT_PIZZA_ID, filter_delivered
from tillroll.pizza.pricing import daily_volumes, price_daily_volumes
from tillroll.sources.incremental import IncrementalTable
from tillroll.streaming.view import StreamingView, make_sum_merger

_COUNT_COLUMNS = ("lines", "meat_lines", "filled_extras")
_VOLUMES_SCHEMA = (
    "lines bigint, meat_lines bigint, filled_extras bigint, distance decimal(18,1)"
)


class DailyProfit(StreamingView):
    """Delivered orders, revenue, courier pay and profit per `order_date`, at the stated prices.

    Order lines and pickups may arrive out of order, and a late line can move its whole order to an earlier date.
    Each batch therefore retracts the affected orders' previous contributions to the daily totals and adds their
    updated ones. Read cost then scales with the number of days rather than the number of orders.
    """

    @cached_property
    def orders(self) -> IncrementalTable:
        """The state table of running aggregates, keyed by order."""
        schema_ddl = f"order_id bigint, order_time timestamp_ntz, pickup_time timestamp_ntz, {_VOLUMES_SCHEMA}"
        return self._table("orders", schema_ddl, _merge_partial_orders)

    @cached_property
    def days(self) -> IncrementalTable:
        """The output table, keyed by day. An upsert applies positive or negative deltas to a day's volumes."""
        return self._table(
            "days",
            f"order_date date, total_orders bigint, {_VOLUMES_SCHEMA}",
            make_sum_merger("order_date"),
        )

    def source(self) -> DataFrame:
        order_lines = self._stream("customer_orders").select(
            "order_id",
            "order_time",
            F.lit(1).alias("lines"),
            F.col("pizza_id").eqNullSafe(MEAT_PIZZA_ID).cast("int").alias("meat_lines"),
            filled_item_count("extras").alias("filled_extras"),
        )
        pickups = filter_delivered(self._stream("runner_orders")).select(
            "order_id", "pickup_time", "distance"
        )
        return order_lines.unionByName(pickups, allowMissingColumns=True)

    def reduced(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate the batch to one row per order, since neither table needs a finer grain."""
        return _merge_partial_orders(batch)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.write_batch(batch, batch_id)
        existing_orders = prune_for_join(
            self.orders.read(before=batch_id), batch, "order_id"
        )
        affected_orders = existing_orders.join(
            batch.select("order_id"), "order_id", "left_semi"
        )
        old_volumes = daily_volumes(affected_orders)
        retractions = old_volumes.withColumns(
            {name: -F.col(name) for name in old_volumes.columns if name != "order_date"}
        )
        # Skip the merge for the first batch, which processes the backlog and has no prior state.
        updated_orders = (
            _merge_partial_orders(affected_orders.unionByName(batch))
            if batch_id
            else batch
        )
        self.days.upsert(
            daily_volumes(updated_orders).unionByName(retractions), batch_id
        )

    def read(self) -> DataFrame:
        return price_daily_volumes(self.days.read().where(F.col("total_orders") > 0))


def _merge_partial_orders(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_id").agg(
        *[
            F.min(name).alias(name)
            for name in ("order_time", "pickup_time", "distance")
        ],
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )
