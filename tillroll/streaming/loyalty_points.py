"""Streaming view of loyalty points balances."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.operators.pruning import prune_for_join
from tillroll.restaurant.points import points_balances
from tillroll.sources.incremental import IncrementalTable
from tillroll.sources.tables import load
from tillroll.streaming.view import StreamingView, make_sum_merger


class LoyaltyPoints(StreamingView):
    """`total_items` and `points` per known customer, including the sign-up bonus.

    Points for each batch are calculated from the menu and members tables as of processing time.
    """

    @cached_property
    def balances(self) -> IncrementalTable:
        """The output table, keyed by customer. An upsert adds to the balance."""
        schema_ddl = "customer_id bigint, total_items bigint, points bigint"
        return self._table("balances", schema_ddl, make_sum_merger("customer_id"))

    def source(self) -> DataFrame:
        return self._stream("purchases")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        menu, members = load(batch.sparkSession, self.data_dir, "menu", "members")
        members = prune_for_join(members, batch, "customer_id")
        self.balances.upsert(points_balances(batch, menu, members), batch_id)

    def read(self) -> DataFrame:
        return self.balances.read()
