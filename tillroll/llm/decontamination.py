"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles that also occur in the document.
Unlike Jaccard similarity it does not decrease as the document grows, so a one-line question can be found in a book.

Items are partitioned by shingle count, in powers of two. Each item has a MinHash sketch (its lowest shingle hashes)
whose length depends on its partition. For each partition, a document's sketch consists of its hashes in the same low
range, and the fraction of an item's sketch found there estimates containment. Sketches are longer than the number of
shingles a match is allowed to miss, so the estimate has no false negatives. Candidates are then verified against the
actual words.

A benchmark that fits in one size-limited block is broadcast, and the corpus is scanned once without a shuffle. For a
larger benchmark, only a Bloom filter of the sketches is broadcast, and the hashes that pass it are joined to the
sketches. Both strategies return the same matches, and the number of scans does not grow with the benchmark size.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import Batches, matches, find_runs, slice_by_text_bytes
from tillroll.llm.characters import (
    to_code_points,
    combine_hashes,
    make_span_hasher,
    find_word_bounds,
)
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.operators.sequences import with_running_total
from tillroll.operators.skew import join_salted, join_skewed
from tillroll.sources.folders import materialize

# Maximum benchmark size to broadcast to executors, and the size of the Bloom filter used for larger benchmarks.
BLOCK_BYTES = 16 * 2**20
# Per-item size in a block, excluding the item's text.
_ITEM_OVERHEAD_BYTES = 64
# Sketch hashes beyond the number a match may miss, so that a single common phrase does not produce a candidate.
_EXTRA_SKETCH_HASHES = 3

# Long texts are searched in chunks of about this many characters.
PIECE_CHARS = 2**18

_WORD_PATTERN = re.compile(r"[^\W_]+")
# U+0345 is not a letter, but becomes one after case folding.
_WORD_SEPARATOR_PATTERN = re.compile(r"[^\w\u0345]")
_SKETCH_SCHEMA = pa.schema(
    dict.fromkeys(["item_id", "width", "size_class", "shingles", "needed"], pa.int64())
    | {"text": pa.string(), "sketch": pa.list_(pa.int64())}
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "shared_shingles", "item_shingles"], pa.int64())
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) whose containment is at least `threshold`.

    The columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment`. Words are runs of letters
    and digits, compared case-insensitively. An item shorter than a shingle must occur in full. Null texts and texts
    without words never match, and empty input produces no rows. Null IDs are preserved. Duplicate items count once;
    duplicate documents are each reported. `block_bytes` only affects how the work is distributed.
    Very long texts are processed in chunks that overlap by one shingle, which gives the same matches in bounded memory.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text()
    ).distinct()
    sketch_fn = partial(
        _sketch_items, shingle_words=shingle_words, threshold=Fraction(str(threshold))
    )
    sketches = materialize(
        items.mapInArrow(sketch_fn, from_arrow_schema(_SKETCH_SCHEMA))
    )
    texts = documents.select(doc_id(), sanitized_text())
    if (
        sketches.agg(F.zeroifnull(F.sum(_estimate_item_bytes()))).first()[0]
        <= block_bytes
    ):
        matches_df = texts.mapInArrow(
            _ItemIndex.of(sketches.toArrow()).search, from_arrow_schema(_MATCH_SCHEMA)
        )
    else:
        matches_df = _search_by_joins(texts, sketches, block_bytes)
    return materialize(matches_df).withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns.

    Rows that share a `doc_id` (including null) are all dropped if any of them is contaminated.
    """
    contaminated_ids = find_contamination(documents, benchmark, **options).select(
        "doc_id"
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _estimate_item_bytes() -> Column:
    return F.octet_length("text") + _ITEM_OVERHEAD_BYTES


def _search_by_joins(
    texts: DataFrame, sketches: DataFrame, block_bytes: int
) -> DataFrame:
    """Find matches for a benchmark of any size by joining each text to its candidate items, one block at a time.

    Items are keyed by their byte `offset`. Texts are keyed by a `content` hash, so duplicates share their candidates;
    a hash collision only adds more candidates to verify.
    """
    items = materialize(
        with_running_total(
            sketches, [], ["shingles", "item_id"], _estimate_item_bytes(), "offset"
        )
    )
    texts = texts.withColumn("content", F.xxhash64("text"))
    candidates = materialize(_join_candidates(texts, items, block_bytes))
    candidate_texts = join_skewed(
        texts,
        materialize(candidates.select("content").distinct()),
        "content",
        "left_semi",
    )
    item_blocks = (
        join_skewed(candidates, items.drop("sketch"), "offset")
        .groupBy(
            "content", "width", F.floor(F.col("offset") / block_bytes).alias("block")
        )
        .agg(
            F.collect_list(F.struct("item_id", "shingles", "needed", "text")).alias(
                "items"
            )
        )
    )
    # The blocks duplicate item texts and are far larger than Spark estimates, so they must never be broadcast.
    joined = join_salted(
        materialize(candidate_texts), item_blocks.hint("merge"), "content"
    )
    return joined.select("doc_id", "text", "width", "items").mapInArrow(
        _verify_candidate_batches, from_arrow_schema(_MATCH_SCHEMA)
    )


def _join_candidates(
    texts: DataFrame, items: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return (`content`, `offset`) for each text and item where the text contains enough of the item's sketch hashes."""
    hits_needed = (F.size("sketch") - F.col("shingles") + F.col("needed")).alias(
        "hits_needed"
    )
    sketch_hashes = materialize(
        items.select("offset", "width", hits_needed, F.explode("sketch").alias("hash"))
    )
    bloom_filter = _SketchFilter.of(sketch_hashes, filter_bytes)
    filtered_hashes = texts.select("content", "text").mapInArrow(
        bloom_filter.passing, "content bigint, hash bigint"
    )
    hits = join_skewed(
        materialize(filtered_hashes.distinct()), sketch_hashes, "hash"
    ).groupBy("content", "offset", "hits_needed")
    return (
        hits.count()
        .where(F.col("count") >= F.col("hits_needed"))
        .select("content", "offset")
    )


def _verify_candidate_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from _to_match_batches(
            (document_id.as_py(), *match)
            for document_id, text, width, items in zip(*batch.columns)
            for match in _verify_candidates(
                text.as_py(), width.as_py(), pa.Table.from_struct_array(items.values)
            )
        )


def _verify_candidates(
    text: str, width: int, candidates: pa.Table
) -> Iterator[tuple[int | None, int, int]]:
    """Verify candidates by exact shingle overlap, holding only a few items and one text chunk in memory at a time."""
    for row_slice in slice_by_text_bytes(candidates["text"], PIECE_CHARS):
        shingled_items = [
            (item, _build_shingles(_tokenize_words(item["text"]), width))
            for item in candidates[row_slice].to_pylist()
        ]
        missing_shingles = set().union(*(shingles for _, shingles in shingled_items))
        for chunk in _split_with_overlap(text, width):
            missing_shingles -= _build_shingles(_tokenize_words(chunk), width)
        for item, shingles in shingled_items:
            if (num_shared := len(shingles - missing_shingles)) >= item["needed"]:
                yield item["item_id"], num_shared, item["shingles"]


def _to_match_batches(rows: Iterable[tuple]) -> Batches:
    if columns := [list(column) for column in zip(*rows)]:
        yield pa.record_batch(columns, schema=_MATCH_SCHEMA)


def _tokenize_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.casefold())


def _build_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[shift:] for shift in range(width))))


def _split_with_overlap(text: str, width: int) -> Iterator[str]:
    """Split a text at word boundaries into chunks that overlap by `width` words, so that no shingle is lost."""
    start, overlap = 0, ""
    while separator := _WORD_SEPARATOR_PATTERN.search(text, start + PIECE_CHARS):
        chunk = overlap + text[start : separator.start()]
        yield chunk
        start = separator.start()
        overlap = " ".join(_tokenize_words(chunk)[-width:])
    yield overlap + text[start:]


def _chunk_texts(texts: Sequence[str], width: int) -> Iterable[Sequence[str]]:
    """Return multiple short texts as one batch, or a single, possibly long, text as one batch per chunk."""
    return [texts] if len(texts) > 1 else zip(_split_with_overlap(texts[0], width))


def _hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each word, as defined by `_tokenize_words`."""
    code_points, text_starts = to_code_points([text.casefold() for text in texts])
    starts, ends = find_word_bounds(code_points)
    word_counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    return make_span_hasher(code_points)(starts, ends), np.repeat(
        np.arange(len(texts)), word_counts
    )


def _hash_shingles(
    words: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle that does not cross a text boundary."""
    num_shingles = max(len(words) - width + 1, 0)
    hashes = combine_hashes(
        *(words[shift : shift + num_shingles] for shift in range(width))
    ).view(np.int64)
    is_within_text = text_indices[:num_shingles] == text_indices[width - 1 :]
    return hashes[is_within_text], text_indices[:num_shingles][is_within_text]


def _sketch_items(batches: Batches, shingle_words: int, threshold: Fraction) -> Batches:
    for batch in batches:
        sketch_rows = []
        for item in batch.to_pylist():
            if not (words := _tokenize_words(item["text"])):
                continue
            width = min(shingle_words, len(words))
            num_shingles = len(_build_shingles(words, width))
            size_class = (num_shingles - 1).bit_length()
            sketch_length = (
                math.floor((1 - threshold) * 2**size_class) + _EXTRA_SKETCH_HASHES
            )
            hashes, _ = _hash_shingles(*_hash_words([item["text"]]), width)
            item.update(
                width=width,
                size_class=size_class,
                shingles=num_shingles,
                needed=math.ceil(threshold * num_shingles),
            )
            sketch_rows.append(item | {"sketch": np.unique(hashes)[:sketch_length]})
        yield pa.RecordBatch.from_pylist(sketch_rows, _SKETCH_SCHEMA)


@dataclass(frozen=True)
class _SketchFilter:
    """A Bloom filter where each sketch hash sets two bits in one of the `cells`, plus the items' shingle `widths`."""

    cells: np.ndarray
    widths: Sequence[int]

    @classmethod
    def of(cls, sketch_hashes: DataFrame, size_bytes: int) -> "_SketchFilter":
        cells = np.zeros(max(size_bytes // 8, 1), np.int64)
        cell_index = F.pmod(F.shiftright("hash", 12), F.lit(len(cells))).alias("cell")
        bitmask = F.expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
        )
        populated_cells = (
            sketch_hashes.groupBy(cell_index)
            .agg(F.bit_or(bitmask).alias("bits"))
            .toArrow()
        )
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells, sketch_hashes.agg(F.collect_set("width")).first()[0])

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bitmask = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
        return self.cells[(hashes >> 12) % len(self.cells)] & bitmask == bitmask

    def passing(self, batches: Batches) -> Batches:
        """Yield the text's `content` key and the shingle's `hash` for each shingle that passes the Bloom filter."""
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], PIECE_CHARS):
                content_hashes = batch["content"][row_slice].to_numpy()
                for hashed_words in map(
                    _hash_words,
                    _chunk_texts(
                        batch["text"][row_slice].to_pylist(), max(self.widths)
                    ),
                ):
                    for hashes, text_indices in (
                        _hash_shingles(*hashed_words, width) for width in self.widths
                    ):
                        mask = self.may_hold(hashes)
                        yield pa.record_batch(
                            {
                                "content": content_hashes[text_indices[mask]],
                                "hash": hashes[mask],
                            }
                        )


@dataclass(frozen=True)
class _Partition:
    """An inverted index over sketches of similar-sized items: sorted hashes, their items, and a low-bits bitmap."""

    fewest_needed: int
    hashes: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, members: np.ndarray) -> "_Partition":
        sketches = table["sketch"].take(members).combine_chunks()
        hashes = sketches.flatten().to_numpy()
        occupied = np.zeros(2 ** (8 * len(hashes)).bit_length(), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        order = np.argsort(hashes)
        item_indices = np.repeat(members, sketches.value_lengths())
        return cls(
            table["needed"].to_numpy()[members].min(),
            hashes[order],
            item_indices[order],
            occupied,
        )

    def shared(self, hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return a (text index, hash) row for each shingle hash that occurs in a sketch."""
        candidate_indices = np.flatnonzero(
            (hashes <= self.hashes[-1])
            & self.occupied[hashes & (len(self.occupied) - 1)]
        )
        matched_indices = candidate_indices[
            self.hashes[np.searchsorted(self.hashes, hashes[candidate_indices])]
            == hashes[candidate_indices]
        ]
        return np.column_stack([text_indices[matched_indices], hashes[matched_indices]])

    def hits(
        self, shared_hashes: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the text index, matched items and their hit counts for each text that is long enough to match.

        `shared_hashes` must contain sorted, deduplicated rows from `shared`.
        """
        for start, run_length in zip(*find_runs(shared_hashes[:, 0])):
            if word_counts[text_index := shared_hashes[start, 0]] >= self.fewest_needed:
                _, hash_indices = matches(
                    self.hashes, shared_hashes[start : start + run_length, 1]
                )
                yield text_index, *np.unique(
                    self.items[hash_indices], return_counts=True
                )


@dataclass(frozen=True)
class _ItemIndex:
    """A search index over one block of benchmark items, with partitions grouped by shingle width."""

    table: pa.Table
    partitions: dict[int, list[_Partition]]
    hits_needed: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_ItemIndex":
        widths = table["width"].to_numpy()
        size_classes = table["size_class"].to_numpy()
        partitions: dict[int, list[_Partition]] = {}
        for width, size_class in sorted(
            set(zip(widths.tolist(), size_classes.tolist()))
        ):
            item_indices = np.flatnonzero(
                (widths == width) & (size_classes == size_class)
            )
            partitions.setdefault(width, []).append(_Partition.of(table, item_indices))
        allowed_misses = table["shingles"].to_numpy() - table["needed"].to_numpy()
        sketch_lengths = table["sketch"].combine_chunks().value_lengths().to_numpy()
        return cls(
            table.drop_columns("sketch").combine_chunks(),
            partitions,
            sketch_lengths - allowed_misses,
        )

    def search(self, batches: Batches) -> Batches:
        for batch in batches:
            match_rows = []
            for row_slice in slice_by_text_bytes(batch["text"], PIECE_CHARS):
                doc_ids, texts = (
                    batch["doc_id"][row_slice].to_pylist(),
                    batch["text"][row_slice].to_pylist(),
                )
                chunk_batches = _chunk_texts(texts, max(self.partitions, default=1))
                for (text_index, width), item_indices in self._candidates(
                    chunk_batches, len(texts)
                ).items():
                    match_rows += [
                        (doc_ids[text_index], *match)
                        for match in _verify_candidates(
                            texts[text_index], width, self.table.take(item_indices)
                        )
                    ]
            yield from _to_match_batches(match_rows)

    def _candidates(
        self, chunk_batches: Iterable[Sequence[str]], num_texts: int
    ) -> dict[tuple[int, int], list[int]]:
        """Return candidate item indices keyed by (text index, shingle width). Each batch holds one chunk per text."""
        shared_by_partition: dict[tuple[int, int], np.ndarray] = {}
        word_counts = np.zeros(num_texts, np.int64)
        for word_hashes, text_indices in map(_hash_words, chunk_batches):
            word_counts += np.bincount(text_indices, minlength=num_texts)
            for width, partitions in self.partitions.items():
                shingles = _hash_shingles(word_hashes, text_indices, width)
                for partition_index, partition in enumerate(partitions):
                    if len(new_rows := partition.shared(*shingles)):
                        shared_by_partition[width, partition_index] = np.unique(
                            np.vstack(
                                [
                                    shared_by_partition.get(
                                        (width, partition_index), new_rows
                                    ),
                                    new_rows,
                                ]
                            ),
                            axis=0,
                        )
        candidates: dict[tuple[int, int], list[int]] = {}
        for (width, partition_index), shared_hashes in shared_by_partition.items():
            for text_index, item_indices, hit_counts in self.partitions[width][
                partition_index
            ].hits(shared_hashes, word_counts):
                if candidate_items := item_indices[
                    hit_counts >= self.hits_needed[item_indices]
                ].tolist():
                    candidates.setdefault((text_index, width), []).extend(
                        candidate_items
                    )
        return candidates
