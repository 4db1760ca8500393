"""Top-k selection, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int = 1) -> DataFrame:
    """Return the first `k` rows by `order`. Each task keeps only its local top `k`, which avoids a full sort."""
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int = 1,
    *,
    place: str | None = None,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, optionally with their rank in a column named by `place`.

    With `keep_ties`, rows tied with any of the first `k` are also kept. Spark applies the limit in each task
    before the shuffle (for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles
    only `k` rows per task.
    """
    rank_column = place or "_place"
    rank = F.rank() if keep_ties else F.row_number()
    ranked_df = df.withColumn(
        rank_column, rank.over(Window.partitionBy(*keys).orderBy(*order))
    )
    ranked_df = ranked_df.where(F.col(rank_column) <= k)
    return ranked_df if place else ranked_df.drop(rank_column)
