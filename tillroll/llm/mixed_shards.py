"""Training shards that each preserve the source mix, built on top of a token store.

Token files are sorted by `doc_id`, so no single file follows the weights and a document's repeats are adjacent.
This module writes a manifest next to them that assigns documents to shards. Shards get Sainte-Laguë quotas for every
source (see `mixing`) and are filled from each source's document sequence, in which all documents appear once before any
repeats. The files support random access by document, so no tokens need to be copied or shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import COPIES_PER_LOT
from tillroll.llm.mixing import apportion_blocks, compute_document_sizes
from tillroll.llm.token_store import read_tokens
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sequences import with_running_total
from tillroll.sources import sinks
from tillroll.sources.folders import join_path, materialize

_QUOTAS_FOLDER = "quotas"
_SHARDS_FOLDER = "shards"


def write_shards(
    mixed_df: DataFrame,
    folder: str,
    block_words: int = 16,
    shard_blocks: int = 2**20,
    seed: int = 42,
) -> None:
    """Assign every row of a mix, including repeats, to a shard of about `shard_blocks` blocks of words.

    Writes `quotas` (`shard`, `source`, `words`) and `shards` (`shard`, `doc_id`, `source`, `size`) under `folder`.
    Documents are assigned whole, by their midpoint, so a source deviates from a quota by less than its longest document.
    Null is treated as a regular source, texts without words use no quota, and empty input produces empty tables.
    """
    offsets_df = _assign_source_offsets(mixed_df, seed)
    targets_df = materialize(
        offsets_df.groupBy("tape").agg(F.sum("size").cast("double").alias("target"))
    )
    quotas_df = materialize(apportion_blocks(targets_df, block_words, shard_blocks))
    quota_words = (F.col("blocks") * block_words).alias("words")
    sinks.replace_table(
        quotas_df.select("shard", "tape.source", quota_words),
        join_path(folder, _QUOTAS_FOLDER),
    )

    # Insert a boundary row with the shard id delta at the start of each quota, so a running total yields the shard id.
    shard_delta = F.col("shard") - F.lag("shard", default=0).over(
        Window.partitionBy("tape").orderBy("shard")
    )
    boundaries_df = quotas_df.select(
        "tape",
        (2 * block_words * F.col("first_block") - 1).alias("place"),
        shard_delta.alias("rise"),
    )
    midpoints_df = offsets_df.withColumn("place", 2 * F.expr("start + size div 2"))
    combined_df = materialize(
        midpoints_df.unionByName(boundaries_df, allowMissingColumns=True)
    )
    assigned_df = with_running_total(
        combined_df, ["tape"], ["place"], F.col("rise"), "shard"
    ).where(F.isnull("rise"))
    manifest_df = assigned_df.select(
        "shard", "doc_id", "tape.source", "size"
    ).sortWithinPartitions("shard")
    sinks.replace_table(manifest_df, join_path(folder, _SHARDS_FOLDER))


def read_shard(spark: SparkSession, folder: str, shard_id: int) -> DataFrame:
    """Read one shard's documents: `doc_id`, `source`, `size`, `n_tokens` and packed `ids`. No others are decompressed.

    Documents are looked up by id, so rows that share an id, including null, all get the first stored row's tokens.
    """
    join_key = F.struct("doc_id")
    manifest_df = spark.read.parquet(join_path(folder, _SHARDS_FOLDER)).where(
        F.col("shard") == shard_id
    )
    tokens_df = top_per_group(
        read_tokens(spark, folder, manifest_df).withColumn("key", join_key),
        ["key"],
        ["start"],
    )
    joined_df = manifest_df.withColumn("key", join_key).join(
        tokens_df.select("key", "n_tokens", "ids").hint("merge"), "key"
    )
    return joined_df.drop("key", "shard")


def _assign_source_offsets(mixed_df: DataFrame, seed: int) -> DataFrame:
    """Return each row's `doc_id`, `tape`, `size` and `start`. Copies are numbered in batches to bound array sizes."""
    num_copies = F.col("count")
    batch_start = F.col("done")
    numbered_df = (
        compute_document_sizes(mixed_df)
        .groupBy("key", "doc_id", "tape", "size")
        .count()
        .withColumn(
            "done",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(COPIES_PER_LOT))),
        )
        .withColumn(
            "repeat",
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + COPIES_PER_LOT, num_copies) - 1
                )
            ),
        )
        .select(
            "doc_id",
            "tape",
            "size",
            "repeat",
            F.xxhash64(F.lit(seed), "key").alias("draw"),
        )
    )
    offsets_df = with_running_total(
        materialize(numbered_df),
        ["tape"],
        ["repeat", "draw", "doc_id"],
        F.col("size"),
        "start",
    )
    return materialize(offsets_df.drop("repeat", "draw"))
