"""Find frequent values (heavy hitters) and frequent itemsets in long-tailed data."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import CheckpointChain, materialize

# Large enough that colliding rare values seldom make a bucket frequent, for support thresholds down to about 0.1%.
NUM_BUCKETS = 8_192


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: Fraction
) -> DataFrame:
    """Return the combinations of `columns` found in at least `min_support` of the rows, with their exact `count`.

    Counting every combination would shuffle the whole long tail. Instead, a first pass counts a fixed number
    of hash buckets. A frequent combination must fall in a frequent bucket, so the second pass counts only the
    rows in those buckets, with no false negatives.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(NUM_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    threshold = math.ceil(sum(bucket_counts.values()) * min_support)
    candidates_df = rows.where(
        bucket.isin(
            [
                bucket_id
                for bucket_id, count in bucket_counts.items()
                if count >= threshold
            ]
        )
    )
    return candidates_df.groupBy(*columns).count().where(F.col("count") >= threshold)


def find_frequent_itemsets(
    baskets_df: DataFrame, items_col: str, min_support: Fraction, min_count: int = 1
) -> DataFrame:
    """Return the itemsets that meet both `min_support` (a fraction of the baskets) and `min_count`.

    `items_col` must hold arrays without duplicates; empty arrays don't count as baskets. Output columns: the sorted
    `items`, `baskets` and `support`. Itemsets are mined level-wise: each basket extends every frequent itemset it
    contains with each of its later items. Baskets with the same itemset and remaining items are merged into one
    weighted row, and those rows are checkpointed so that no level recomputes an earlier one. Only partial counts and
    merged rows are shuffled, so an item that appears in every basket doesn't cause skew.
    """
    non_empty_df = baskets_df.where(F.size(items_col) > 0).select(
        F.sort_array(items_col).alias("rest"), F.lit(1).alias("weight")
    )
    checkpoints, levels = CheckpointChain(), []
    prefixes_df = checkpoints.advance(
        _merge_duplicate_baskets(
            non_empty_df.withColumn("items", F.slice("rest", 1, 0))
        )
    )
    num_baskets = prefixes_df.agg(F.sum("weight")).first()[0] or 0
    threshold = max(math.ceil(num_baskets * min_support), min_count, 1)

    while True:
        candidates_df = prefixes_df.select(
            "*", F.posexplode("rest").alias("place", "item")
        ).select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            "weight",
        )
        counts_df = candidates_df.groupBy("items").agg(F.sum("weight").alias("baskets"))
        levels.append(materialize(counts_df.where(F.col("baskets") >= threshold)))
        if levels[-1].isEmpty():
            return reduce(DataFrame.union, levels).withColumn(
                "support", F.col("baskets") / num_baskets
            )
        extendable_df = candidates_df.where(F.size("rest") > 0)
        prefixes_df = checkpoints.advance(
            _merge_duplicate_baskets(
                join_skewed(
                    extendable_df, levels[-1].select("items"), "items", "left_semi"
                )
            )
        )


def _merge_duplicate_baskets(baskets_df: DataFrame) -> DataFrame:
    return baskets_df.groupBy("items", "rest").agg(F.sum("weight").alias("weight"))
