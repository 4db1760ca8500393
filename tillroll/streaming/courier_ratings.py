"""Streaming view of courier ratings."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.functions import not_null
from tillroll.operators.pruning import prune_for_join
from tillroll.pizza.facts import filter_delivered
from tillroll.ratings.couriers import mean_ratings
from tillroll.ratings.submissions import is_valid_submission, latest_per_order
from tillroll.sources.incremental import IncrementalTable
from tillroll.sources.tables import load_table
from tillroll.streaming.view import StreamingView

_STATE_SCHEMA = "order_id bigint, submitted_at timestamp_ntz, submission_id bigint, rating int, runner_id bigint"


class CourierRatings(StreamingView):
    """Each courier's `rated_orders` and `avg_rating`, from the latest valid rating of each delivered order.

    A newer submission replaces the order's previous rating. Duplicates and late-arriving older rows have no effect.
    """

    @cached_property
    def ratings(self) -> IncrementalTable:
        """The output table, keyed by order."""
        return self._table("ratings", _STATE_SCHEMA, latest_per_order)

    def source(self) -> DataFrame:
        return self._stream("rating_submissions").where(is_valid_submission())

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = filter_delivered(
            load_table(batch.sparkSession, self.data_dir, "runner_orders")
        )
        order_couriers = deliveries.where(not_null("runner_id")).select(
            "order_id", "runner_id"
        )
        rated_orders = latest_per_order(batch).join(
            prune_for_join(order_couriers, batch, "order_id"), "order_id"
        )
        self.ratings.upsert(rated_orders, batch_id)

    def read(self) -> DataFrame:
        return mean_ratings(self.ratings.read())
