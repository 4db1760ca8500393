"""Near-duplicate document detection with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at most one
bit. Fingerprints are bucketed by segment value, each value is indexed under its one-bit wildcard variants, and an
equi-join on those finds the values one bit apart. Fingerprints in the same or joined buckets are then verified on all
64 bits.

Duplicates are cheap at every stage. Fingerprints are deduplicated before the search. Only distinct segment values are
indexed, so a variant matches at most two values and the join has no hot key. Buckets are compared tile by tile in
separate tasks, each of which emits only enough links to keep its matches connected.

Pages from one template can produce a hot bucket with millions of fingerprints, too many to compare pairwise. The bits
outside the segment are then split round-robin into k + 1 blocks, at least one of which is equal in any near-duplicate
pair, and the hot bucket and its neighbours are searched again with the segment mask expanded by each block.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import (
    Batches,
    slice_by_cost,
    concat_ranges,
    lengths_to_offsets,
)
from tillroll.llm.components import connected_components, build_spanning_forest
from tillroll.llm.documents import doc_id, row_key, take_copies
from tillroll.operators.skew import join_skewed
from tillroll.sources.folders import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Approximate number of fingerprints from one bucket that are collected into a single row.
TILE_SIZE = 512
# A bucket is hot above this many tiles for each block that mask expansion would replicate its fingerprints to.
_TILES_PER_BLOCK = 2
# At a distance of 3, this leaves at most 14 bits outside the mask, and so at most 2**14 fingerprints per bucket.
_MAX_MASK_EXPANSIONS = 3
# `value` is the fingerprint ANDed with `mask`, which covers the segment and any blocks added by expansion.
_BUCKET_KEY = ["segment", "mask", "value"]
_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**15
_LINK_BATCH_SIZE = 2**18


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a bigint: each bit is 1 if it is set in the XXH64 of over half of the shingles.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and repeated shingles count each time. A text
    shorter than `shingle_words` forms a single shingle. A null text, or one without words, has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(
        text.cast("string").cast("binary")
    )


def near_duplicate_groups(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked; see `fingerprint` for null, empty and short texts.
    The output has one row per input row, including duplicates, and is empty for empty input. Rows with a null id are
    linked like any other, and a component with only null ids has a null `component_id`.
    """
    roots_df = materialize(
        _with_component_root(
            _materialize_fingerprints(documents_df, shingle_words), max_distance
        ).drop("key")
    )
    component_ids_df = materialize(
        roots_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return join_skewed(roots_df, component_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row from each of the `near_duplicate_groups`: the one with the smallest id, nulls last."""
    fingerprints_df = _materialize_fingerprints(documents_df, shingle_words)
    canonical_df = (
        _with_component_root(fingerprints_df, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    return take_copies(
        documents_df,
        row_key("text"),
        fingerprints_df,
        canonical_df.withColumn("copies", F.lit(1)),
    )


def build_fingerprint_links(
    fingerprints_df: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return links (`a`, `b`) between `fingerprint` values with the same connected components as all near pairs."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distinct_df = materialize(fingerprints_df.select("fingerprint").dropna().distinct())
    candidates_df = reduce(
        DataFrame.union, _generate_candidate_tiles(distinct_df, max_distance, tile_size)
    )
    return candidates_df.mapInArrow(
        partial(_verify_candidate_links, max_distance=max_distance),
        "a bigint, b bigint",
    )


def _generate_candidate_tiles(
    distinct_df: DataFrame, max_distance: int, tile_size: int
) -> Iterator[DataFrame]:
    """Yield tile pairs (`members`, `others`) for each mask width. Every near pair appears in at least one row."""
    segments = _split_bit_ranges(max_distance // 2 + 1)
    num_blocks = max_distance + 1
    masks = F.array(*[F.lit(_build_bitmask(bits)).cast("bigint") for bits in segments])
    masked_df = distinct_df.select(
        "fingerprint", F.posexplode(masks).alias("segment", "mask")
    )
    max_tiles = _TILES_PER_BLOCK * num_blocks
    for num_expansions in range(_MAX_MASK_EXPANSIONS + 1):
        members_df = masked_df.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        buckets_df = materialize(
            members_df.groupBy(_BUCKET_KEY).agg(
                F.ceil(F.count("*") / tile_size).alias("tiles")
            )
        )
        large_df = materialize(buckets_df.where(F.col("tiles") > 1))
        tiled_df = join_skewed(members_df, large_df, _BUCKET_KEY, "left")
        pairs_df = _find_near_values(buckets_df, segments)
        if (
            num_expansions == _MAX_MASK_EXPANSIONS
            or large_df.where(F.col("tiles") > max_tiles).isEmpty()
        ):
            yield _build_tile_pairs(pairs_df, tiled_df)
            return
        pairs_df = materialize(pairs_df)
        is_hot = F.greatest("tiles", "other_tiles") > max_tiles
        yield _build_tile_pairs(pairs_df.where(~is_hot), tiled_df)
        deferred_df = pairs_df.where(is_hot).select(
            "segment", "mask", F.explode(F.array("value", "other_value"))
        )
        deferred_df = materialize(
            deferred_df.toDF(*_BUCKET_KEY)
            .distinct()
            .withColumn("wider", _expand_masks(num_blocks))
        )
        expanded_df = join_skewed(members_df, deferred_df, _BUCKET_KEY)
        masked_df = materialize(
            expanded_df.select(
                "fingerprint", "segment", F.explode("wider").alias("mask")
            )
        )


def _expand_masks(num_blocks: int) -> Column:
    """Split the bits outside `mask` round-robin into blocks, and return an array of `mask` ORed with each block."""
    mask = F.col("mask")
    bits = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    unmasked_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def expand_mask(block: Column) -> Column:
        block_bits = F.filter(
            unmasked_bits, lambda _, index: index % num_blocks == block
        )
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), expand_mask)
    )


def _build_tile_pairs(bucket_pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """For each bucket pair, pair every tile of one bucket with every tile of the other."""
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1)))
    tiles_df = members_df.groupBy(*_BUCKET_KEY, tile.alias("tile")).agg(
        F.collect_list("fingerprint").alias("members")
    )
    other_tile_key = ["segment", "mask", "other_value", "other_tile"]
    is_same_bucket = F.col("value") == F.col("other_value")
    first_other_tile = F.when(is_same_bucket, F.col("tile")).otherwise(0)
    return (
        bucket_pairs_df.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        .join(tiles_df, [*_BUCKET_KEY, "tile"])
        .where(~is_same_bucket | (F.col("tiles") > 1) | (F.size("members") > 1))
        .withColumn(
            "other_tile",
            F.explode(F.sequence(first_other_tile, F.col("other_tiles") - 1)),
        )
        .join(tiles_df.toDF(*other_tile_key, "others"), other_tile_key)
        .select("members", "others")
    )


def _materialize_fingerprints(documents_df: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize each row's id, key and fingerprint."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(
        documents_df.select(doc_id(), row_key("text").alias("key"), fingerprint_col)
    )


def _with_component_root(df: DataFrame, max_distance: int) -> DataFrame:
    """Add a `root` column with the smallest fingerprint in each row's connected component."""
    roots_df = connected_components(build_fingerprint_links(df, max_distance)).toDF(
        "fingerprint", "root"
    )
    return join_skewed(df, roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _split_bit_ranges(count: int) -> list[range]:
    return [
        range(start, end)
        for start, end in pairwise(
            FINGERPRINT_BITS * i // count for i in range(count + 1)
        )
    ]


def _build_bitmask(bits: range) -> int:
    """Return the signed 64-bit integer with exactly these bits set."""
    return sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)


def _find_near_values(buckets_df: DataFrame, segments: list[range]) -> DataFrame:
    """Pair each bucket with itself, and once with each same-mask bucket whose value differs in one segment bit."""
    positions = F.array(
        *[F.sequence(F.lit(bits[0]), F.lit(bits[-1])) for bits in segments]
    )
    variants_df = buckets_df.withColumn(
        "wildcard", F.explode(F.get(positions, "segment"))
    )
    bit = F.expr("shiftleft(1L, wildcard)")
    is_set = F.col("value").bitwiseAND(bit) != 0
    # A variant is encoded as the wildcard position and the value with that bit cleared.
    bit_unset_df = variants_df.where(~is_set).select("wildcard", *_BUCKET_KEY, "tiles")
    bit_set_df = variants_df.where(is_set).select(
        "wildcard",
        "mask",
        F.col("value").bitwiseXOR(bit).alias("value"),
        F.col("tiles").alias("other_tiles"),
    )
    pairs_df = bit_unset_df.join(
        bit_set_df.hint("merge"), ["wildcard", "mask", "value"]
    )
    pairs_df = pairs_df.withColumn("other_value", F.col("value").bitwiseOR(bit)).drop(
        "wildcard"
    )
    return pairs_df.unionByName(
        buckets_df.withColumns(
            {"other_value": F.col("value"), "other_tiles": F.col("tiles")}
        )
    )


def _verify_candidate_links(tile_pairs: Batches, max_distance: int) -> Batches:
    buffer, buffer_size = [], 0
    for pairs in chain.from_iterable(
        _find_near_pairs(batch, max_distance) for batch in tile_pairs
    ):
        buffer.append(pairs)
        buffer_size += pairs.shape[1] + 1
        if buffer_size >= _LINK_BATCH_SIZE:
            yield _build_spanning_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _build_spanning_batch(buffer)


def _build_spanning_batch(pair_arrays: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(build_spanning_forest(*np.hstack(pair_arrays))), ["a", "b"]
    )


def _find_near_pairs(
    tile_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per near pair. Small tiles are compared in batches, and large ones as a matrix."""
    sizes, other_sizes = (
        column.value_lengths().to_numpy().astype(np.int64)
        for column in tile_pairs.columns
    )
    for rows in slice_by_cost(sizes * other_sizes, _COMPARISON_BATCH_SIZE):
        members, others = (
            column[rows].flatten().to_numpy() for column in tile_pairs.columns
        )
        if rows.stop - rows.start == 1:
            a, b = np.broadcast_arrays(members[:, None], others)
        else:
            pair_counts = np.repeat(other_sizes[rows], sizes[rows])
            a = np.repeat(members, pair_counts)
            b = others[
                concat_ranges(
                    np.repeat(lengths_to_offsets(other_sizes[rows]), sizes[rows]),
                    pair_counts,
                )
            ]
        match_indices = np.flatnonzero(
            np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        )
        yield np.stack([a.flat[match_indices], b.flat[match_indices]])
