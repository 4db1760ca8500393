"""Streaming view of row counts per log table partition, used to reconcile streaming and batch reads."""

from collections.abc import Callable
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.incremental import IncrementalTable
from tillroll.sources.partitioned import PARTITION_COLUMNS, with_partition_column
from tillroll.sources.tables import load_table
from tillroll.streaming.view import StreamingView, make_sum_merger

_KEY_COLUMNS = ("table_name", "partition_date", "partition_id")


class PartitionCounts(StreamingView):
    """`stream_rows` per non-empty partition, identified by `table_name` and `partition_date` or `partition_id`."""

    @cached_property
    def counts(self) -> IncrementalTable:
        """The output table, keyed by table name and partition."""
        schema_ddl = "table_name string, partition_date date, partition_id bigint, stream_rows bigint"
        return self._table("counts", schema_ddl, make_sum_merger(*_KEY_COLUMNS))

    def source(self) -> DataFrame:
        return _get_row_partitions(self._stream, "stream_rows")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()

    def reconciled(self) -> DataFrame:
        """Process all available data and return each streaming count alongside `batch_rows` from a batch read."""
        batch_counts = _get_row_partitions(
            partial(load_table, self.spark, self.data_dir), "batch_rows"
        )
        combined_counts = make_sum_merger(*_KEY_COLUMNS)(
            batch_counts.unionByName(self.catch_up(), allowMissingColumns=True)
        )
        return combined_counts.fillna(0, ["batch_rows", "stream_rows"])


def _get_row_partitions(
    read_table: Callable[[str], DataFrame], count_column: str
) -> DataFrame:
    """Map each row of each log table to its table name, its partition value and a count of 1."""
    log_dfs = [
        with_partition_column(read_table(name), name).select(
            F.lit(name).alias("table_name"),
            F.col(column).alias(
                "partition_id" if column.endswith("_id") else "partition_date"
            ),
        )
        for name, column in PARTITION_COLUMNS.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), log_dfs
    ).withColumn(count_column, F.lit(1))
