"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

The mix is a sequence of equal-sized blocks of words, with a fixed number of blocks per shard. Each block goes to the
source with the highest quotient target / (2 * blocks allocated + 1). This rule never revokes an allocation, so every
shard gets integer quotas that track the targets, and rounding error doesn't accumulate across shards.

A source's blocks are filled from its document sequence (identified by the `tape` column): its documents in a seeded
order, repeated for up to the allowed number of epochs. The seed therefore determines which documents are sampled, no
document repeats before all others from its source are included, and at most one document per source is truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import doc_id, row_key, take_copies
from tillroll.operators.sequences import with_running_total
from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Its tables join on `tape`, which wraps the source in a struct to make the key null-safe.

    `tapes` holds each document's `size` and `start` offset in words, `targets` each source's `source_size` and
    `target`, and `quotas` the `first_block` and the number of `blocks` that each `shard` takes from each source.
    """

    tapes: DataFrame
    targets: DataFrame
    quotas: DataFrame
    block_words: int
    max_repeats: int

    def amounts(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, its source's `source_size` and `target`, words `taken`, and `source`."""
        return self._taken().select(
            "doc_id", "size", "source_size", "target", "taken", "tape.source"
        )

    def pieces(self) -> DataFrame:
        """Return each `shard`'s slices: `words` words of `doc_id` from `first_word`, in zero-based epoch `repeat`."""
        # Bin each source's offsets by the size of its largest quota, which turns the range join into an equi-join.
        bin_sizes_df = materialize(
            self.quotas.groupBy("tape").agg(
                (F.max("blocks") * self.block_words).alias("cell_words")
            )
        )
        spans_df = self.quotas.join(bin_sizes_df, "tape").select(
            "tape",
            "shard",
            "cell_words",
            (F.col("first_block") * self.block_words).alias("span_start"),
            ((F.col("first_block") + F.col("blocks")) * self.block_words).alias(
                "span_end"
            ),
        )
        copies_df = (
            join_skewed(
                self._taken().where(F.col("taken") > 0),
                bin_sizes_df,
                "tape",
                sample_from=self.tapes,
            )
            .withColumn(
                "repeat",
                F.explode(
                    F.sequence(F.lit(0), _int_divide(F.col("taken") - 1, F.col("size")))
                ),
            )
            .withColumn(
                "start", F.col("start") + F.col("repeat") * F.col("source_size")
            )
            .withColumn("end", F.col("start") + F.col("size"))
        )
        spans_df = materialize(
            _explode_range_bins(spans_df, "span_start", "span_end").drop("cell_words")
        )
        start = F.greatest("start", "span_start")
        end = F.least("end", "span_end")
        return (
            _explode_range_bins(copies_df, "start", "end")
            .join(spans_df, ["tape", "cell"])
            .where(
                (start < end)
                & (_int_divide(start, F.col("cell_words")) == F.col("cell"))
            )
            .withColumns({"first_word": start - F.col("start"), "words": end - start})
            .select("shard", "tape.source", "doc_id", "repeat", "first_word", "words")
        )

    def apply(self, documents_df: DataFrame) -> DataFrame:
        """Return the sampled documents as full rows, once for each copy of which the mix takes at least half."""
        num_copies = _int_divide(2 * F.col("taken") + F.col("size"), 2 * F.col("size"))
        copy_counts_df = (
            self._taken()
            .where(F.col("taken") > 0)
            .groupBy("key")
            .agg(F.sum(num_copies).alias("copies"))
        )
        return take_copies(
            documents_df, row_key("text", "source"), self.tapes, copy_counts_df
        )

    def _taken(self) -> DataFrame:
        allocations_df = self.quotas.groupBy("tape").agg(
            (F.sum("blocks") * self.block_words).alias("allotted")
        )
        sources_df = materialize(self.targets.join(allocations_df, "tape", "left"))
        source_words_taken = F.least(
            F.zeroifnull("allotted"), self.max_repeats * F.col("source_size")
        )
        epoch_size = F.greatest("source_size", F.lit(1))
        partial_epoch_words = F.greatest(
            F.least(source_words_taken % epoch_size - F.col("start"), "size"), F.lit(0)
        )
        words_taken = (
            _int_divide(source_words_taken, epoch_size) * F.col("size")
            + partial_epoch_words
        )
        return join_skewed(self.tapes, sources_df, "tape").withColumn(
            "taken", words_taken
        )


def plan_mix(
    documents_df: DataFrame,
    weights_df: DataFrame,
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 16,
    shard_blocks: int = 2**20,
    seed: int = 42,
) -> MixPlan:
    """Allocate `share` times the corpus word count across sources according to `weights_df` (`source`, `weight`).

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed by weight. Blocks
    that rounding pushes past that cap are left underfilled. Words are split on ASCII whitespace; null and empty
    texts have none and are never sampled. Null is treated as a regular source. A source whose weight is missing, null
    or not positive gets nothing, and the largest of duplicate weights is used. Tied quotients are broken by source in
    code point order, nulls last. Every row is a separate document regardless of its id; empty input gives an empty mix.
    """
    if share < 0 or min(max_repeats, block_words, shard_blocks) < 1:
        raise ValueError(
            "share can't be negative, and repeats, block size and shard size must be at least 1"
        )
    doc_sizes_df = materialize(compute_document_sizes(documents_df))
    hashed_df = doc_sizes_df.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    offsets_df = materialize(
        with_running_total(
            hashed_df, ["tape"], ["draw", "doc_id"], F.col("size"), "start"
        ).drop("draw")
    )

    source_sizes_df = doc_sizes_df.groupBy("tape").agg(
        F.sum("size").alias("source_size")
    )
    weight = F.col("weight").cast("double")
    weights_df = (
        weights_df.where((weight > 0) & ~F.isnan(weight))
        .groupBy(_source_key())
        .agg(F.max(weight).alias("weight"))
    )
    targets_df = materialize(
        _compute_capped_targets(
            source_sizes_df.join(weights_df, "tape", "left"), share, max_repeats
        )
    )
    return MixPlan(
        offsets_df,
        targets_df,
        materialize(apportion_blocks(targets_df, block_words, shard_blocks)),
        block_words,
        max_repeats,
    )


def compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, identifying `key`, source key (`tape`) and `size` in words."""
    word_count = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN))
    ).cast("bigint")
    return documents_df.select(
        doc_id(),
        row_key("text", "source").alias("key"),
        _source_key(),
        word_count.alias("size"),
    )


def assign_cyclic_weights(
    documents_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(value) for value in weight_cycle]),
        source_index % len(weight_cycle),
    )
    return (
        documents_df.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("weight", weight)
    )


def apportion_blocks(
    targets_df: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Compute the non-zero Sainte-Laguë quotas per `shard` and `tape`, as `first_block` and number of `blocks`.

    For each shard, all blocks up to its end are apportioned. With s sources, a source with fraction p of the total
    target is guaranteed about p * (blocks - s / 2) of them and gets at most p * (blocks + s / 2), so only the
    few quotients between these bounds need to be ranked.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    total_target = F.sum("target").over(global_window)
    sources_df = targets_df.where(F.col("target") > 0).select(
        "tape",
        "target",
        (F.col("target") / total_target).alias("part"),
        (F.count("*").over(global_window) / 2).alias("leeway"),
        F.round(total_target / block_words).cast("bigint").alias("all_blocks"),
    )
    cumulative_blocks = F.least((F.col("shard") + 1) * shard_blocks, "all_blocks")
    quotient_window = shard_window.orderBy(
        F.desc(F.col("target") / (2 * F.col("block") - 1)),
        F.asc_nulls_last("tape.source"),
    )
    candidates_df = (
        sources_df.where(F.col("all_blocks") > 0)
        .repartition(get_shuffle_parallelism(targets_df.sparkSession), "tape")
        .withColumn(
            "shard",
            F.explode(
                F.sequence(
                    F.lit(0), _int_divide(F.col("all_blocks") - 1, F.lit(shard_blocks))
                )
            ),
        )
        .withColumn(
            "certain",
            F.greatest(
                F.floor(F.col("part") * (cumulative_blocks - F.col("leeway"))) - 1,
                F.lit(0),
            ),
        )
        .withColumn(
            "possible",
            F.ceil(F.col("part") * (cumulative_blocks + F.col("leeway"))) + 1,
        )
        .withColumn("open", cumulative_blocks - F.sum("certain").over(shard_window))
        .withColumn("block", F.explode(F.sequence(F.col("certain") + 1, "possible")))
        .withColumn("won", F.row_number().over(quotient_window) <= F.col("open"))
    )
    cumulative_df = candidates_df.groupBy("shard", "tape").agg(
        (F.min("certain") + F.count_if("won")).alias("so_far")
    )
    prev_total = F.lag("so_far", default=0).over(
        Window.partitionBy("tape").orderBy("shard")
    )
    quotas_df = cumulative_df.select(
        "shard",
        "tape",
        prev_total.alias("first_block"),
        (F.col("so_far") - prev_total).alias("blocks"),
    )
    return quotas_df.where(F.col("blocks") > 0)


def _compute_capped_targets(
    sources_df: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute capped targets from one row per source, redistributing the excess in a single step (water-filling).

    Sources saturate in order of cap / weight. If all sources before a given one are saturated, the rest split the
    remaining budget at some rate per unit of weight. The highest such rate is the one redistribution converges to.
    """
    global_window = Window.partitionBy()
    cap = F.when(
        F.col("weight").isNotNull(), max_repeats * F.col("source_size")
    ).otherwise(0)
    saturation_window = Window.orderBy(cap / F.col("weight"), "tape")
    preceding_caps = F.zeroifnull(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    preceding_weight = F.zeroifnull(
        F.sum("weight").over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    remaining_budget = share * F.sum("source_size").over(global_window) - preceding_caps
    rates_df = sources_df.withColumn(
        "rate",
        F.try_divide(
            remaining_budget, F.sum("weight").over(global_window) - preceding_weight
        ),
    )
    target = F.least(
        cap.cast("double"), F.col("weight") * F.max("rate").over(global_window)
    )
    return rates_df.select("tape", "source_size", target.alias("target"))


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("tape")


def _int_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which stays exact where doubles lose precision."""
    return F.call_function("div", dividend, divisor)


def _explode_range_bins(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each range into one row per bin (`cell`) of `cell_words` words that it overlaps."""
    first_bin = _int_divide(F.col(start), F.col("cell_words"))
    last_bin = _int_divide(F.col(end) - 1, F.col("cell_words"))
    return rows.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))
