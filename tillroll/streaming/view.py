"""Base class and shared helpers for streaming views."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import cached
from tillroll.sources.folders import join_path, count_matching, exists
from tillroll.sources.incremental import IncrementalTable
from tillroll.sources.tables import stream_table


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by the keys and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


class StreamingView(ABC):
    """Base class for views that stream from tables in `data_dir` into tables in `output_dir`.

    The checkpoint is also stored in `output_dir`. On restart, Spark replays the unfinished batch with the
    same rows and id. Table writes are idempotent per batch id, which gives exactly-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame that produces the micro-batches."""

    def reduced(self, batch: DataFrame) -> DataFrame:
        """Preprocess a micro-batch before it is cached and passed to `absorb`. Defaults to a no-op."""
        return batch

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the view's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the stream is running."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It triggers at interval `every` (e.g. '1 minute'), or else stops when caught up."""
        checkpoint_path = join_path(self.output_dir, "progress")
        if not exists(self.spark, checkpoint_path) and count_matching(
            self.spark, self.output_dir, "*/batch-*"
        ):
            # Without the checkpoint, batch ids would restart at 0 and new batches would be skipped as already written.
            raise FileExistsError(
                f"{self.output_dir} holds a view's tables but not its progress"
            )
        writer = (
            self.source()
            .writeStream.outputMode("update")
            .foreachBatch(self._read_and_absorb)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint_path).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()

    def _read_and_absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch once and apply it. This also updates Spark's state store and join size statistics."""
        with cached(self.reduced(batch)) as cached_batch:
            cached_batch.count()
            self.absorb(cached_batch, batch_id)

    def _stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name, self.files_per_batch)

    def _table(
        self,
        name: str,
        schema_ddl: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> IncrementalTable:
        return IncrementalTable(
            self.spark,
            join_path(self.output_dir, name),
            StructType.fromDDL(schema_ddl),
            merge,
        )
