"""Matrix factorization of user preferences, with top-k recommendation of each user's unseen items.

Users and items get low-rank latent vectors whose dot product predicts preference, fitted by alternating least squares
on implicit feedback (Hu, Koren and Volinsky, 'Collaborative Filtering for Implicit Feedback Datasets', 2008). Training
cost is linear in the number of observed user-item pairs, and a user's items are never self-joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sequences import with_running_total
from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

# Maximum number of item vectors sent to the executors for one pass over the users.
BLOCK_ITEMS = 2**16
_SCORE_BATCH_SIZE = 2**21
_PAIRS_PER_TASK = 50_000


@dataclass(frozen=True)
class FactorModel:
    """Materialized `users` (`user`, `features`, seen item indices in `had`) and `items` (`item`, `number`, `features`)."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def fit(
        cls,
        ratings_df: DataFrame,
        items_df: DataFrame,
        rank: int = 8,
        confidence: float = 3.0,
        reg_param: float = 0.3,
        max_iter: int = 10,
        seed: int = 42,
    ) -> Self:
        """Fit the model on one row per `user` and `item` (both bigints) with a positive rating in `liking`.

        `items_df` must list every `item` once. Items with no interactions get null features and don't affect the others.
        """
        rated_items_df = ratings_df.select(
            "item", F.lit(False).alias("unknown")
        ).distinct()
        items_df = _with_row_index(
            items_df.select("item")
            .join(rated_items_df, "item", "left")
            .fillna(True, "unknown"),
            "unknown",
            "item",
        )
        indexed_df = join_skewed(ratings_df, items_df, "item").select(
            "user", F.struct("number", "liking").alias("pair")
        )
        # Each collected list has at most one entry per item.
        users_df = _with_row_index(
            indexed_df.groupBy("user").agg(
                F.sort_array(F.collect_list("pair")).alias("pairs")
            ),
            "user",
        )
        training_df = users_df.select(F.col("number").alias("user"), F.inline("pairs"))

        user_factors_df = item_factors_df = ratings_df.sparkSession.createDataFrame(
            [], "id int, features array<float>"
        )
        if num_ratings := training_df.count():
            num_blocks = min(
                num_ratings // _PAIRS_PER_TASK + 1,
                get_shuffle_parallelism(ratings_df.sparkSession),
            )
            als = ALS(
                rank=rank,
                alpha=confidence,
                regParam=reg_param,
                maxIter=max_iter,
                seed=seed,
                implicitPrefs=True,
            )
            als_model = (
                als.setNumBlocks(num_blocks)
                .setItemCol("number")
                .setRatingCol("liking")
                .fit(training_df)
            )
            user_factors_df = als_model.userFactors
            item_factors_df = als_model.itemFactors
        users_df = users_df.join(user_factors_df.toDF("number", "features"), "number")
        items_df = items_df.join(
            item_factors_df.toDF("number", "features"), "number", "left"
        ).drop("unknown")
        users_df = users_df.select(
            "user", "features", F.col("pairs.number").alias("had")
        )
        return cls(materialize(users_df), materialize(items_df), rank)

    def best_new_items(self, places: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
        """Return each user's top `places` unseen items as `user`, `item` and a 1-based rank in `place`.

        Every item is scored for every user by matrix multiplication, one block of items at a time, but tasks emit only
        the running top-k. Items without features rank last, and ties are broken by lowest id.
        """
        empty_top_k = {
            "items": F.array().cast("array<bigint>"),
            "scores": F.array().cast("array<double>"),
        }
        top_k_df = self.users.withColumns(empty_top_k)
        for block_start in range(0, self.items.count(), block_items):
            block = self.items.where(
                F.col("number").between(block_start, block_start + block_items - 1)
            ).toArrow()
            merge_block = partial(
                _merge_top_items,
                block=block.sort_by("number"),
                rank=self.rank,
                places=places,
            )
            top_k_df = (materialize(top_k_df) if block_start else top_k_df).mapInArrow(
                merge_block, top_k_df.schema.toNullable()
            )
        ranked_df = top_k_df.select(
            "user", F.posexplode("items").alias("place", "item")
        )
        return ranked_df.withColumn("place", F.col("place") + 1)


def _with_row_index(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based row index as `number`. ALS only accepts 32-bit ids, so the cast fails if the index overflows."""
    indexed_df = with_running_total(materialize(df), [], order_by, F.lit(1), "number")
    return materialize(indexed_df.withColumn("number", F.col("number").cast("int")))


def _merge_top_items(
    batches: Iterator[pa.RecordBatch], block: pa.Table, rank: int, places: int
) -> Iterator[pa.RecordBatch]:
    """Score a block of items and merge them into each user's running top-k `items` and `scores`."""
    item_vectors = (
        block["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, rank)
        .astype(np.float64)
    )
    block_start = block["number"][0].as_py()
    chunk_size = _SCORE_BATCH_SIZE // len(block) + 1
    for users in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        scores = np.full((len(users), places + len(block)), -np.inf)
        items = np.tile(
            np.append(np.zeros(places, np.int64), block["item"]), (len(users), 1)
        )
        is_filled = (
            np.arange(places) < users["items"].value_lengths().to_numpy()[:, None]
        )
        scores[:, :places][is_filled], items[:, :places][is_filled] = (
            users["scores"].flatten(),
            users["items"].flatten(),
        )

        block_scores = scores[:, places:]
        block_scores[:, : len(item_vectors)] = (
            users["features"].flatten().to_numpy().reshape(-1, rank) @ item_vectors.T
        )
        block_scores[:, len(item_vectors) :] = np.finfo(np.float64).min
        user_indices = np.repeat(np.arange(len(users)), users["had"].value_lengths())
        seen_items = users["had"].flatten().to_numpy()
        in_block = (block_start <= seen_items) & (seen_items < block_start + len(block))
        block_scores[user_indices[in_block], seen_items[in_block] - block_start] = (
            -np.inf
        )

        rows, top_k = np.arange(len(users)), []
        for _ in range(places):
            best_columns = scores.argmax(axis=1)
            top_k.append((items[rows, best_columns], scores[rows, best_columns]))
            scores[rows, best_columns] = -np.inf
        items, scores = map(np.column_stack, zip(*top_k))
        is_valid = scores > -np.inf
        offsets = np.append(0, np.cumsum(is_valid.sum(axis=1))).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[is_valid])
            for values in (items, scores)
        ]
        yield pa.record_batch([*users.columns[:-2], *list_arrays], users.schema.names)
