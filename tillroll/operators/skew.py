"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a sample. The sample only affects how work is distributed: every row is still
processed, and results never depend on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

from tillroll.operators.sizes import fits_broadcast, get_shuffle_parallelism

SAMPLE_RATE = 0.01
SAMPLE_SEED = 7
# Below this size, processing a group in a single task is faster than splitting it.
MIN_HOT_ROWS = 20_000

SALT_COLUMN = "_salt"
# Salts hash to arbitrary partitions, so several per partition are needed to cover them all.
SALTS_PER_PARTITION = 4
MAX_SALTS = 8_192
_EXACT_TYPES = (IntegralType, DateType, TimestampNTZType)

LookupJoin = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, stored as 64-bit hashes that also cover nulls. Falsy if empty."""

    columns: StructType
    hashes: Sequence[int]
    estimated_rows: int
    salts: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        keys = [F.col(field.name).try_cast(field.dataType) for field in self.columns]
        return F.xxhash64(*keys).isin(list(self.hashes))

    def salted(self, facts: DataFrame) -> DataFrame:
        """Add a `SALT_COLUMN` that distributes hot-key rows across all partitions, and is 0 for other rows.

        The salt hashes the row's integer, date and timestamp columns together with its input partition id, so even
        exact duplicates can be separated. Unlike a random salt, it is deterministic across task retries.
        """
        exact_columns = [
            field.name
            for field in facts.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *exact_columns), F.lit(self.salts))
        return facts.withColumn(
            SALT_COLUMN, F.when(self.holds_row(), salt).otherwise(0)
        )

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup's hot-key rows once per salt, for joining to `salted` rows. Other rows get salt 0."""
        max_salt = F.when(self.holds_row(), self.salts - 1).otherwise(0)
        return lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that each fill at least half of an average shuffle partition. Runs a job over the key columns.

    The number of hot keys is at most twice the number of partitions, regardless of table size.
    """
    parallelism = get_shuffle_parallelism(rows.sparkSession)
    sample_df = rows.select(*keys).sample(SAMPLE_RATE, SAMPLE_SEED)
    # The rollup adds a grand total row, with a null hash, that holds the sample size.
    counts_df = sample_df.rollup(F.xxhash64(*keys).alias("hash")).count()
    top_df = (
        counts_df.where(F.col("count") >= MIN_HOT_ROWS * SAMPLE_RATE)
        .orderBy(F.desc("count"))
        .limit(2 * parallelism + 1)
    )
    key_counts = dict(top_df.agg(F.collect_list(F.struct("hash", "count"))).first()[0])

    sample_size = key_counts.pop(None, 0)
    hot_counts = {
        key_hash: count
        for key_hash, count in key_counts.items()
        if count * 2 * parallelism >= sample_size
    }
    num_salts = min(SALTS_PER_PARTITION * parallelism, MAX_SALTS)
    return HotKeys(
        sample_df.schema.toNullable(),
        list(hot_counts),
        int(sum(hot_counts.values()) / SAMPLE_RATE),
        num_salts,
    )


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: LookupJoin = "inner",
    *,
    sample_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute `facts.join(lookup, on, how)` for facts that may be heavily skewed on a key, including null.

    The lookup is broadcast if it is small enough. Otherwise any hot keys are salted. Use this when the facts
    can't be aggregated to one row per key before the join. If the facts are expensive to compute, pass a cheaper
    table with the same keys as `sample_from` for hot key detection. If the hot keys are already known, pass them
    as `hot` to skip detection.
    """
    if how in get_args(LookupJoin) and fits_broadcast(lookup):
        return facts.join(
            F.broadcast(lookup), on if isinstance(on, str) else list(on), how
        )
    return join_salted(facts, lookup, on, how, sample_from=sample_from, hot=hot)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: LookupJoin = "inner",
    *,
    sample_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like `join_skewed`, but skip the broadcast size check. Use for lookups known to grow with the facts."""
    if how not in get_args(LookupJoin):
        raise ValueError(f"a salted {how!r} join would repeat lookup rows")
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = find_hot_keys(facts if sample_from is None else sample_from, keys)
    if hot:
        return (
            hot.salted(facts)
            .join(hot.copied(lookup), [*keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )
    return facts.join(lookup, keys, how)
