"""A Parquet table written incrementally in numbered batches, such as streaming micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import folders, sinks

# Every 8th batch compacts the previous 7, every 64th the previous 63, and so on.
COMPACTION_FACTOR = 8


@dataclass(frozen=True)
class IncrementalTable:
    """A table that writes each batch once to its own folder, so replaying a batch after a failure is idempotent.

    With `merge`, the table is keyed and each batch is an upsert: `merge` reduces rows that share a key to one
    row of the same schema, and must give the same result regardless of how the rows are split into batches.
    Rows are merged on read and during compaction. Write cost therefore scales with the batch size rather than
    the table size, and a read opens only a logarithmic number of folders.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None

    def write_batch(
        self,
        rows: DataFrame,
        batch_id: int,
        still_needed: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Write a batch unless it is already committed. Batch ids must be consecutive, starting at 0.

        If the batch triggers compaction, `still_needed` selects which rows of the earlier batches to retain.
        """
        if batch_id and not self.has_batch(batch_id - 1):
            raise ValueError(
                f"batch {batch_id} can't be stored: {self.path} lacks batch {batch_id - 1}"
            )
        rows = rows.to(self.schema)
        paths_to_compact = self._folders(_first_included_batch_id(batch_id), batch_id)
        if paths_to_compact:
            rows = self._merged(
                still_needed(self._scan(paths_to_compact)).unionByName(rows)
            ).hint("rebalance")
        sinks.write_once(rows, self._folder(batch_id))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch to one row per key and write it to a keyed table."""
        self.write_batch(self._merged(rows), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot of the table, or the snapshot before the given batch id."""
        paths = self._folders(0, self.next_batch_id() if before is None else before)
        if not paths:
            return sinks.empty_table(self.spark, self.schema)
        return self._merged(self._scan(paths)) if len(paths) > 1 else self._scan(paths)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return sinks.is_complete(self.spark, self._folder(batch_id))

    def next_batch_id(self) -> int:
        """Return the next batch id, which equals the number of committed batches."""
        latest_folder = folders.get_last_matching(self.spark, self.path, "batch-*")
        if latest_folder is None:
            return 0
        latest_batch_id = int(latest_folder.removeprefix("batch-"))
        return (
            latest_batch_id + 1 if self.has_batch(latest_batch_id) else latest_batch_id
        )

    def _folder(self, batch_id: int) -> str:
        return folders.join_path(self.path, f"batch-{batch_id:010d}")

    def _folders(self, start: int, stop: int) -> list[str]:
        """Return the folders that together cover each batch in [`start`, `stop`) exactly once."""
        paths = []
        while stop > start:
            paths.append(self._folder(stop - 1))
            stop = _first_included_batch_id(stop - 1)
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).to(self.schema) if self.merge else rows


def _first_included_batch_id(batch_id: int) -> int:
    """Return the id of the earliest batch included in the folder of `batch_id`."""
    span = 1
    while (batch_id + 1) % (span * COMPACTION_FACTOR) == 0:
        span *= COMPACTION_FACTOR
    return batch_id + 1 - span
