"""Table size and cluster parallelism estimates, used to choose between equivalent query plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate upper bound on the stored input bytes per task in a join between large tables.
BYTES_PER_JOIN_TASK = 64 * 2**20
# The size the optimizer reports for a source without statistics, such as an RDD.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is larger."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Spark estimates a join as the product of its sides, so it takes even a join of two tiny tables for huge.
    Such rows are measured instead, which is cheap because everything they are made from is small.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    estimated_bytes, source_bytes = _get_size_estimates(rows)
    if estimated_bytes <= threshold:
        return True
    if source_bytes > threshold:
        return False
    measured_bytes = rows.agg(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
    ).first()[0]
    return (measured_bytes or 0) <= threshold


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table so that expensive per-row work doesn't run in only one or two tasks.

    A table whose sources exceed the broadcast threshold is returned unchanged.
    """
    _, source_bytes = _get_size_estimates(rows)
    if source_bytes > _get_broadcast_threshold(rows.sparkSession):
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *rows.columns
    )


def repartition_for_join(dfs: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Repartition join inputs that have one row per key, so that task count rather than task size grows with the data.

    Spark would otherwise coalesce their partitions by compressed size, and never add more. An input that was just
    grouped by the key is reshuffled only if the session has too few partitions. Inputs that are small or of unknown
    size are returned unchanged.
    """
    source_bytes = sum(_get_size_estimates(df)[1] for df in dfs)
    if not BYTES_PER_JOIN_TASK < source_bytes < _UNKNOWN_SIZE_BYTES:
        return list(dfs)
    num_partitions = max(
        source_bytes // BYTES_PER_JOIN_TASK + 1,
        get_shuffle_parallelism(dfs[0].sparkSession),
    )
    return [df.repartition(num_partitions, key) for df in dfs]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _get_size_estimates(rows: DataFrame) -> tuple[int, int]:
    """Return the optimizer's size estimates, in bytes, for the DataFrame and for its source tables combined."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    source_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return plan.stats().sizeInBytes(), source_bytes
