"""Token alignment between a byte-level vocabulary (A) and a SentencePiece vocabulary (B).

Cross-tokenizer distillation and vocabulary transfer both start from this alignment: the groups of tokens that cover
the same bytes, and which token IDs in one vocabulary tend to overlap which IDs in the other.

Very long texts are split into byte-range chunks. Separate tasks tokenize and align the chunks into fragments (see
`fragments`), which are then merged by a tree reduction. All other texts form a single chunk and are aligned without a
shuffle.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import Batches, to_list_array, sum_by_key, slice_by_text_bytes
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.llm.fragments import EMPTY_FRAGMENT, Fragment
from tillroll.llm.pieces import SPACE_MARK, PieceModel
from tillroll.llm.tokenizing import TextEncoder, byte_alphabet
from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.sources.folders import materialize

CHUNK_BYTES = 2**16
# Limits the size of the pair counts broadcast to executors, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2**20

_TEXT_BYTES_AT_ONCE = 2**20
_PACKED_BYTES_AT_ONCE = 2**22
# Each task should align at least this many chunks to amortize tokenizer initialization.
_CHUNKS_PER_TASK = 16
# Both tokenizers restart at a space that follows a visible ASCII character, or a character in U+00C0 to U+07FF or
# U+4000 to U+D7FF (neither range contains whitespace). The pattern matches their UTF-8 encodings.
_CHUNK_BOUNDARY_PATTERN = re.compile(
    rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf]|[\xe4-\xed][\x80-\xbf]{2})(?= .)", re.DOTALL
)

_CHUNK_KEY_FIELDS = dict.fromkeys(["row", "doc_id", "chunk", "chunks"], pa.int64())
_CHUNK_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS | {"text": pa.string(), "begin": pa.int64(), "end": pa.int64()}
)
_FRAGMENT_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS
    | dict.fromkeys(["n_a", "n_b", "n_groups"], pa.int64())
    | {"groups": pa.binary()}
)
_PAIR_FIELDS = {"a_id": pa.int32(), "b_id": pa.int32()}
_TOTAL_COLUMNS = ("n_links", "n_best", "count_sum")
_UNMATCHED_PAIR_TYPE = pa.struct(_PAIR_FIELDS | {"links": pa.int64()})
_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(["row", "doc_id", *_TOTAL_COLUMNS], pa.int64())
    | {"unsent": pa.list_(_UNMATCHED_PAIR_TYPE)}
)


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizers A and B, plus the bytes of each token in A. Create instances with `TokenizerPair.load`."""

    a: TextEncoder
    b: PieceModel
    a_spellings: pa.Array

    @classmethod
    def load(cls, byte_level_path: str, sentencepiece_path: str) -> "TokenizerPair":
        """Load a `tokenizers` file and a `sentencepiece` model. Executors do not need access to either file."""
        a_encoder = TextEncoder.load(byte_level_path, end_id=0, specials_as_text=True)
        vocabulary = json.loads(a_encoder.definition)["model"]["vocab"]
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        return cls(
            a_encoder,
            PieceModel.load(sentencepiece_path, checked=False),
            pa.array(token_bytes, pa.binary()),
        )

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length of each token in A and in B, indexed by token ID."""
        return (
            pc.binary_length(self.a_spellings).to_numpy(),
            pc.binary_length(self.b.spellings).to_numpy(),
        )

    def starts_afresh_at_spaces(self) -> bool:
        """Return True if no token can span a word and the following space. Otherwise, texts are never split."""
        boundary_crossing_pairs = [
            pair for pair in self.b.neighbours if pair[1] == SPACE_MARK != pair[0]
        ]
        return self.a.by_pieces and not boundary_crossing_pairs

    def fragments(
        self, texts: pa.Array, starts: list[int], ends: list[int]
    ) -> Iterator[Fragment | None]:
        """Yield the fragment for a byte range of each text, or None if the tokens do not decode back to the text.

        Byte offsets include the space prepended to each text.
        """
        prefixed_texts = pc.binary_join_element_wise("", texts, " ")
        encoded = zip(
            prefixed_texts.cast(pa.binary()).to_pylist(),
            self.a.encode(prefixed_texts),
            self.b.encode(texts),
            starts,
            ends,
        )
        for text_bytes, a_packed_ids, b_id_list, *byte_range in encoded:
            a_tokens = _select_tokens_ending_in_range(
                np.frombuffer(a_packed_ids, self.a.id_type)[:-1],
                self.a_spellings,
                text_bytes,
                byte_range,
            )
            b_tokens = _select_tokens_ending_in_range(
                b_id_list.values.to_numpy(), self.b.spellings, text_bytes, byte_range
            )
            yield Fragment.of(*a_tokens, *b_tokens) if a_tokens and b_tokens else None


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = 8,
) -> DataFrame:
    """Align the two tokenizations of each document and materialize the result.

    Returns `doc_id`, a unique `row` ID, the token counts `n_a` and `n_b`, `n_groups` and the serialized `groups`.

    Both tokenizers receive the full text prefixed with one space, and special tokens are treated as plain text. A text
    has no tokens if it is null or empty, or if its tokens do not decode back to it, as happens with U+2581. Each input
    row produces one output row regardless of its ID, and empty input produces no rows. Only texts longer than
    `chunk_bytes` are shuffled. A chunk is extended if there is no space near its end, and each merge combines at most
    `fan_in` fragments. Neither parameter affects the result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "a chunk needs a byte, and a task must add up at least two fragments"
        )
    texts = documents.select(doc_id(), sanitized_text())
    size_bytes = F.octet_length("text").cast("bigint") + 1
    is_long = (size_bytes > chunk_bytes) & F.lit(tokenizers.starts_afresh_at_spaces())
    single_chunk_columns = {
        "row": F.lit(0),
        "chunk": F.lit(0),
        "chunks": F.lit(1),
        "begin": F.lit(0),
        "end": size_bytes,
    }
    aligned_dfs = [
        _align_chunks(
            texts.where(~is_long).withColumns(single_chunk_columns), tokenizers
        )
    ]

    # Materialize the chunks so that row IDs stay stable if a task is rerun.
    long_texts = texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
    chunks = materialize(
        long_texts.mapInArrow(
            partial(_cut, chunk_bytes=chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
        )
    )
    num_chunks, max_chunks_per_text = chunks.agg(F.count("*"), F.max("chunks")).first()
    if num_chunks:
        num_partitions = min(
            get_shuffle_parallelism(documents.sparkSession),
            num_chunks // _CHUNKS_PER_TASK + 1,
        )
        aligned_dfs += _reduced(
            _align_chunks(
                chunks.repartition(num_partitions, "row", "chunk"), tokenizers
            ),
            max_chunks_per_text,
            fan_in,
        )

    groups = F.coalesce("groups", F.lit(EMPTY_FRAGMENT.packed())).alias("groups")
    columns = [
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        "n_a",
        "n_b",
        "n_groups",
        groups,
    ]
    return materialize(
        reduce(DataFrame.union, aligned_dfs).select(*columns), compression="zstd"
    )


def explode_token_groups(alignments: DataFrame) -> DataFrame:
    """Explode `align_tokens` output to one row per group: `row`, `doc_id`, zero-based `place`, `a_ids` and `b_ids`."""

    def deserialize_groups(batches: Batches) -> Batches:
        for batch, fragments in _unpack_batches(batches):
            groups = [
                pa.StructArray.from_arrays(fragment.groups(), ["a_ids", "b_ids"])
                for fragment in fragments
            ]
            yield batch.append_column(
                "groups",
                to_list_array(
                    pa.concat_arrays(groups), np.array(list(map(len, groups)))
                ),
            )

    schema = "row bigint, doc_id bigint, groups array<struct<a_ids: array<int>, b_ids: array<int>>>"
    deserialized = alignments.select("row", "doc_id", "groups").mapInArrow(
        deserialize_groups, schema
    )
    exploded = deserialized.select(
        "row", "doc_id", F.posexplode("groups").alias("place", "group")
    )
    return exploded.select("row", "doc_id", "place", "group.*")


def count_pairs(alignments: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the `documents` containing each linked (overlapping) `a_id` and `b_id` pair, and materialize the result.

    `is_best` marks the pairs with the highest document count for their `a_id`. Duplicate rows are counted separately.
    Counts are pre-aggregated before the shuffle, and the vocabulary sizes bound both the table size and the number of
    rows per token ID.
    """
    token_lengths = tokenizers.lengths()

    def count_batch_pairs(batches: Batches) -> Batches:
        for _, fragments in _unpack_batches(batches):
            document_pairs = np.concatenate(
                [
                    _count_linked_pairs(fragment, token_lengths)[0]
                    for fragment in fragments
                ]
            )
            pair_keys, document_counts = np.unique(document_pairs, return_counts=True)
            yield pa.record_batch(
                [*_unpack_id_pairs(pair_keys), document_counts],
                [*_PAIR_FIELDS, "documents"],
            )

    partial_counts = alignments.select("row", "groups").mapInArrow(
        count_batch_pairs, "a_id int, b_id int, documents bigint"
    )
    totals = partial_counts.groupBy(*_PAIR_FIELDS).agg(
        F.sum("documents").alias("documents")
    )
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize(
        totals.withColumn("is_best", F.col("documents") == max_documents)
    )


def score_links(
    alignments: DataFrame,
    pair_counts: DataFrame,
    tokenizers: TokenizerPair,
    max_sent_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return `n_links`, the number of best-pair links (`n_best`) and the links' `count_sum` per `row` and `doc_id`.

    The `max_sent_pairs` most frequent pairs from `count_pairs` are broadcast to the tasks. The remaining pairs are
    looked up with a join, which therefore has no hot keys. Pairs missing from `pair_counts` count as 0.
    """
    fits_broadcast = pair_counts.count() <= max_sent_pairs
    broadcast_counts = (
        pair_counts
        if fits_broadcast
        else pair_counts.orderBy(F.desc("documents"), *_PAIR_FIELDS).limit(
            max_sent_pairs
        )
    ).toArrow()
    score_fn = partial(
        _score_batches,
        sent=broadcast_counts.sort_by([(name, "ascending") for name in _PAIR_FIELDS]),
        lengths=tokenizers.lengths(),
    )
    scores = materialize(
        alignments.select("row", "doc_id", "groups").mapInArrow(
            score_fn, from_arrow_schema(_SCORE_SCHEMA)
        )
    )
    if fits_broadcast:
        return scores.drop("unsent")
    link_count = F.col("links")
    rare_pairs = scores.select("row", "doc_id", F.inline("unsent")).join(
        pair_counts, list(_PAIR_FIELDS)
    )
    rare_pairs = rare_pairs.select(
        "row",
        "doc_id",
        F.lit(0),
        link_count * F.col("is_best").cast("int"),
        link_count * F.col("documents"),
    )
    return (
        scores.drop("unsent")
        .union(rare_pairs)
        .groupBy("row", "doc_id")
        .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
    )


def _select_tokens_ending_in_range(
    ids: np.ndarray, token_bytes: pa.Array, text_bytes: bytes, byte_range: list[int]
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the IDs and end offsets of the tokens whose last byte is in `byte_range`.

    Returns None if there are no tokens or the full sequence does not decode to `text_bytes`.
    """
    _, offsets, decoded = token_bytes.take(ids).buffers()
    ends = np.frombuffer(offsets, np.int32, len(ids) + 1)[1:]
    if not len(ids) or decoded[: ends[-1]].to_pybytes() != text_bytes:
        return None
    in_range = slice(*np.searchsorted(ends, byte_range, "right"))
    return ids[in_range], ends[in_range]


def _cut(batches: Batches, chunk_bytes: int) -> Batches:
    """Split texts into byte-range chunks.

    Each chunk's `text` extends to a safe token boundary on both sides, so it tokenizes as it does in the full text.
    """
    search_radius = chunk_bytes // 2
    for batch in batches:
        for row_id, document_id, text in zip(
            batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]
        ):
            text_bytes = b" " + text.as_buffer().to_pybytes()
            boundaries = [(0, 0, 0)]
            for offset in range(chunk_bytes, len(text_bytes), chunk_bytes):
                prev_boundary = max(
                    (
                        match.end()
                        for match in _CHUNK_BOUNDARY_PATTERN.finditer(
                            text_bytes, offset - search_radius, offset + 2
                        )
                    ),
                    default=None,
                )
                next_match = _CHUNK_BOUNDARY_PATTERN.search(
                    text_bytes, offset, offset + search_radius
                )
                if prev_boundary and next_match:
                    boundaries.append((prev_boundary, offset, next_match.end()))
            spans = list(pairwise([*boundaries, (len(text_bytes),) * 3]))
            chunks = [
                (
                    row_id,
                    document_id,
                    chunk_index,
                    len(spans),
                    text_bytes[context_start + 1 : context_end],
                    begin - context_start,
                    end - context_start,
                )
                for chunk_index, (
                    (context_start, begin, _),
                    (_, end, context_end),
                ) in enumerate(spans)
            ]
            yield pa.record_batch(list(map(list, zip(*chunks))), schema=_CHUNK_SCHEMA)


def _align_chunks(chunks: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    def align_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], _TEXT_BYTES_AT_ONCE):
                sub_batch = batch[row_slice]
                fragments = tokenizers.fragments(
                    sub_batch["text"],
                    sub_batch["begin"].to_pylist(),
                    sub_batch["end"].to_pylist(),
                )
                columns = map(list, zip(*map(_serialize_fragment, fragments)))
                yield pa.record_batch(
                    [*sub_batch.select(list(_CHUNK_KEY_FIELDS)).columns, *columns],
                    schema=_FRAGMENT_SCHEMA,
                )

    return chunks.to(from_arrow_schema(_CHUNK_SCHEMA)).mapInArrow(
        align_batches, from_arrow_schema(_FRAGMENT_SCHEMA)
    )


def _serialize_fragment(
    fragment: Fragment | None,
) -> tuple[int, int, int, bytes | None]:
    if fragment is None:
        return 0, 0, 0, None
    return (
        len(fragment.a_ids),
        len(fragment.b_ids),
        len(fragment.a_sizes) - 1,
        fragment.packed(),
    )


def _reduced(fragments: DataFrame, longest: int, fan_in: int) -> Iterator[DataFrame]:
    """Merge adjacent fragments with a tree reduction, yielding at each level the texts reduced to a single fragment."""

    def merge_fragments(group: pa.Table) -> pa.Table:
        serialized = group.sort_by("chunk")["groups"]
        first_row = group.select(list(_CHUNK_KEY_FIELDS)).to_pylist()[0]
        merged = (
            None
            if serialized.null_count
            else sum(map(Fragment.unpacked, serialized.to_pylist()), EMPTY_FRAGMENT)
        )
        chunk_key = (
            first_row["row"],
            first_row["doc_id"],
            first_row["chunk"] // fan_in,
            -(-first_row["chunks"] // fan_in),
        )
        return pa.table(
            [[value] for value in (*chunk_key, *_serialize_fragment(merged))],
            schema=_FRAGMENT_SCHEMA,
        )

    while longest > 1:
        fragments = materialize(fragments)
        yield fragments.where(F.col("chunks") == 1)
        unmerged = fragments.where(F.col("chunks") > 1).withColumn(
            "run", F.floor(F.col("chunk") / fan_in)
        )
        fragments = unmerged.groupBy("row", "run").applyInArrow(
            merge_fragments, from_arrow_schema(_FRAGMENT_SCHEMA)
        )
        longest = -(-longest // fan_in)
    yield fragments


def _unpack_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[Fragment]]]:
    """Yield small sub-batches without the `groups` column, along with the fragments deserialized from it."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["groups"], _PACKED_BYTES_AT_ONCE):
            yield batch[row_slice].drop_columns("groups"), list(
                map(Fragment.unpacked, batch["groups"][row_slice].to_pylist())
            )


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _unpack_id_pairs(pair_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pair_keys >> 32).astype(np.int32), pair_keys.astype(np.int32)


def _count_linked_pairs(
    fragment: Fragment, lengths: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct token pairs, packed as int64 keys, and the link count of each."""
    partial_counts = (
        np.unique(_pack_id_pairs(*part.links(*lengths)), return_counts=True)
        for part in fragment.parts()
    )
    return reduce(
        lambda *partials: sum_by_key(*map(np.concatenate, zip(*partials))),
        partial_counts,
    )


def _score_batches(
    batches: Batches, sent: pa.Table, lengths: tuple[np.ndarray, np.ndarray]
) -> Batches:
    lookup_keys = np.append(
        _pack_id_pairs(sent["a_id"].to_numpy(), sent["b_id"].to_numpy()),
        np.iinfo(np.int64).max,
    )
    document_counts = sent["documents"].to_numpy()
    is_best = sent["is_best"].to_numpy()
    for batch, fragments in _unpack_batches(batches):
        totals, unmatched = [], []
        for pair_keys, link_counts in (
            _count_linked_pairs(fragment, lengths) for fragment in fragments
        ):
            indices = np.searchsorted(lookup_keys, pair_keys)
            is_matched = lookup_keys[indices] == pair_keys
            weights = link_counts[is_matched]
            indices = indices[is_matched]
            totals.append(
                (
                    link_counts.sum(),
                    weights @ is_best[indices],
                    weights @ document_counts[indices],
                )
            )
            unmatched.append((pair_keys[~is_matched], link_counts[~is_matched]))
        pair_keys, link_counts = map(np.concatenate, zip(*unmatched))
        unmatched_structs = pa.StructArray.from_arrays(
            [*_unpack_id_pairs(pair_keys), link_counts],
            fields=list(_UNMATCHED_PAIR_TYPE),
        )
        unmatched_lists = to_list_array(
            unmatched_structs, np.array([len(pair_keys) for pair_keys, _ in unmatched])
        )
        yield pa.record_batch(
            [*batch.columns, *np.array(totals, np.int64).T, unmatched_lists],
            schema=_SCORE_SCHEMA,
        )
