"""Encode and decode text with a SentencePiece BPE vocabulary, validated against the `sentencepiece` library.

Text is normalized as the model specifies and split between any two adjacent characters that never appear together in a
piece. No merge can cross such a boundary, so the resulting segments, mostly words, are encoded independently (see
`merge_agenda`), and each distinct segment only once per task. The library also encodes every such segment and decodes
every text, one Arrow batch at a time, and any mismatch fails the job.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.arrays import (
    Batches,
    slice_by_cost,
    to_list_array,
    concat_ranges,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.llm.merge_agenda import NO_SYMBOL, Merges

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_ENCODED_AT_ONCE = 2**21
_DECODED_AT_ONCE = 2**18
_MAX_REMEMBERED_BYTES = 2**25
_SEGMENTS_PER_LINE = 32
_UTF_32 = "utf-32-le"
# Normalization neither changes nor combines digits and these Latin, Cyrillic and Chinese characters.
_PLAIN_CHARS = "0-9a-zа-я一-龥"
_PLAIN_BOUNDARY_PATTERN = re.compile(f"(?<=[{_PLAIN_CHARS}])(?= ?[{_PLAIN_CHARS}])")


def encode_pieces(
    documents_df: DataFrame, model: "PieceModel", add_end: bool = True
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, exactly matching the library without sampling.

    Null is treated as empty text, which yields only the EOS id, and invalid UTF-8 bytes as U+FFFD. Each input row gives
    one output row regardless of its id, and empty input gives none. No shuffle is needed. Very long texts are encoded
    in windows that end at boundaries no merge can cross, so memory grows only with the longest run without a boundary.
    """
    encode_partition = partial(_encode_batches, model=model, add_end=add_end)
    return documents_df.select(doc_id(), sanitized_text()).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>"
    )


def decode_pieces(encoded_df: DataFrame, model: "PieceModel") -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    As in the library, control ids decode to nothing and each invalid UTF-8 byte to U+FFFD. A null list decodes to
    empty text. A null or out-of-vocabulary id fails the job. Very long lists are decoded in windows.
    """

    def decode(ids: pa.Array) -> pa.Array:
        row_slices = slice_by_cost(ids.value_lengths().to_numpy(), _DECODED_AT_ONCE)
        return pa.concat_arrays(
            [model.decode(ids[row_slice]) for row_slice in row_slices]
        )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return encoded_df.withColumn("text", F.arrow_udf(decode, "string")(ids))


def _encode_batches(batches: Batches, model: "PieceModel", add_end: bool) -> Batches:
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], _ENCODED_AT_ONCE):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": model.encode(batch["text"][row_slice], add_end),
                }
            )


@dataclass
class PieceModel:
    """A vocabulary serialized with the job, so executors don't need the model file. Create it with `PieceModel.load`.

    A symbol is a piece id, or a higher id for a character that only occurs inside longer pieces. `symbol_of` maps code
    points to symbols, and `spellings` maps ids to their decoded bytes. `fence` is a sentinel character that never merges.
    """

    definition: bytes
    spellings: pa.Array
    symbol_of: np.ndarray
    merges: Merges
    neighbours: frozenset[str]
    byte_ids: np.ndarray | None
    fence: str
    checked: bool
    _stretches: pa.Array = field(
        default_factory=lambda: pa.array([], pa.large_binary())
    )
    _stretch_ids: pa.Array = field(
        default_factory=lambda: pa.array([], pa.list_(pa.int32()))
    )

    @classmethod
    def load(cls, model_file: str, checked: bool = True) -> "PieceModel":
        """Load a model, raising `ValueError` if BPE merges can't reproduce its output, as with a unigram model.

        If `checked` is false, results are validated against the library only at load time. It still normalizes text.
        """
        model_proto = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(processor.vocab_size())
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        ]
        symbols = dict(zip(processor.id_to_piece(piece_ids), piece_ids))
        scores = dict(zip(symbols, map(processor.get_score, piece_ids)))
        characters = sorted(set(chain.from_iterable(scores)))
        non_piece_chars = [
            character for character in characters if character not in symbols
        ]
        symbols |= {
            character: symbol
            for symbol, character in enumerate(non_piece_chars, processor.vocab_size())
        }
        code_point_to_symbol = np.full(ord(characters[-1]) + 2, NO_SYMBOL, np.int32)
        code_point_to_symbol[list(map(ord, characters))] = [
            symbols[character] for character in characters
        ]

        bigrams = frozenset(map("".join, chain.from_iterable(map(pairwise, scores))))
        unmergeable_chars = set(characters).difference(*bigrams)
        sentinel = min(
            (character for character in unmergeable_chars if character.isalnum()),
            default=None,
        )
        if sentinel is None:
            raise ValueError(
                f"{model_file} has no letter or digit that always stands alone, which checking needs"
            )
        byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        piece_bytes = pa.array(
            [
                _piece_to_bytes(processor, piece_id)
                for piece_id in range(processor.vocab_size())
            ],
            pa.binary(),
        )
        byte_fallback_ids = byte_ids if processor.is_byte(int(byte_ids[0])) else None
        model = cls(
            model_proto,
            piece_bytes,
            code_point_to_symbol,
            Merges.of(symbols, scores),
            bigrams,
            byte_fallback_ids,
            sentinel,
            checked,
        )
        pieces = pa.array(
            [piece.encode(_UTF_32) for piece in scores], pa.large_binary()
        )
        model._check(pieces, model._merged(pieces))
        return model

    def encode(self, texts: pa.Array, add_end: bool = False) -> pa.ListArray:
        """Encode each non-null text into token ids."""
        if len(texts) == 1:
            *prefix_ids, _ = self._library.encode(self.fence)
            first, *rest = [
                self._encoded([window])[0] for window in self._windows(texts[0].as_py())
            ]
            windows = [first, *(ids[len(prefix_ids) + 1 :] for ids in rest)]
            ids = np.concatenate([*(ids[:-1] for ids in windows[:-1]), windows[-1]])
            offsets = np.array([0, len(ids)])
        else:
            ids, offsets = self._encoded(texts.to_pylist())
        if add_end:
            return to_list_array(
                np.insert(ids, offsets[1:], self._library.eos_id()),
                np.diff(offsets) + 1,
            )
        return to_list_array(ids, np.diff(offsets))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each non-null list of token ids into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.spellings):
            raise ValueError(f"ids must be from 0 to {len(self.spellings) - 1}")
        if len(id_lists) > 1:
            return pa.array(self._decoded(ids, lengths), pa.string())
        # Split only between ids that decode to complete characters. A sentinel preserves the next window's leading space.
        is_complete = (
            pc.binary_length(self.spellings).to_numpy() > 1
        ) | pc.starts_with(self.spellings, " ").to_numpy(False)
        can_split = is_complete[ids[:-1]] & is_complete[ids[1:]]
        split_points = {
            offset + can_split[offset:].argmax()
            for offset in range(_DECODED_AT_ONCE, len(can_split), _DECODED_AT_ONCE)
        }
        first, *rest = np.split(
            ids,
            sorted(
                split_point + 1
                for split_point in split_points
                if can_split[split_point]
            ),
        )
        prefixed_windows = (
            np.append(self._library.piece_to_id(self.fence), window) for window in rest
        )
        first, *rest = (
            self._decoded(window, np.array([len(window)]))[0]
            for window in chain([first], prefixed_windows)
        )
        return pa.array([first + "".join(text[1:] for text in rest)])

    def _windows(self, text: str) -> Iterator[str]:
        """Split text into windows that encode as they would in the full text, with a sentinel at each split end."""
        start = 0
        prefix = ""
        search_from = _ENCODED_AT_ONCE
        while match := _PLAIN_BOUNDARY_PATTERN.search(text, search_from):
            split_point = match.start()
            bigram = text[match.start() - 1 : match.start() + 1].replace(
                " ", SPACE_MARK
            )
            search_from = split_point + 1
            if (
                bigram not in self.neighbours
                and self._library.piece_to_id(bigram[0]) != self._library.unk_id()
            ):
                yield prefix + text[start:split_point] + self.fence
                start = split_point
                prefix = self.fence
                search_from = split_point + _ENCODED_AT_ONCE
        yield prefix + text[start:]

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, and each text's start offset followed by the final end offset."""
        segments, segment_offsets = self._cut(self._library.normalize(texts))
        dict_encoded = segments.dictionary_encode()
        segment_ids = self._remembered(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = segment_ids.values.to_numpy()
        offsets = segment_ids.offsets.to_numpy()[segment_offsets]
        if self.byte_ids is None:
            # Collapse consecutive unknown characters into a single id.
            is_unknown = ids == self._library.unk_id()
            repeat_indices = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
            )
            ids = np.delete(ids, repeat_indices)
            offsets = offsets - np.searchsorted(repeat_indices, offsets)
        return ids, offsets

    def _decoded(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        starts = lengths_to_offsets(lengths)
        variant_indices = ids.astype(np.int64)
        is_empty = self._is_silent[ids]
        non_empty_indices = np.append(np.flatnonzero(~is_empty), len(ids))
        variant_indices[np.flatnonzero(is_empty[:-1]) + 1] += len(self.spellings)
        first_indices = non_empty_indices[np.searchsorted(non_empty_indices, starts)]
        first_indices = first_indices[first_indices < starts + lengths]
        variant_indices[first_indices] = ids[first_indices] + 2 * len(self.spellings)
        texts = list(
            map(
                _decode_utf8,
                pc.binary_join(
                    to_list_array(self._forms.take(variant_indices), lengths), b""
                ).to_pylist(),
            )
        )
        if self.checked:
            expected = self._library.decode(
                [row_ids.tolist() for row_ids in np.split(ids, starts[1:])],
                num_threads=1,
            )
            if texts != expected:
                raise ValueError("the sentencepiece library decodes some ids otherwise")
        return texts

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling."""
        return {name: getattr(self, name) for name in self.__dataclass_fields__}

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def _is_silent(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy() == 0

    @cached_property
    def _forms(self) -> pa.Array:
        """Each id's bytes in three variants: mid-text, after a control id (which no character spans), and at text start."""
        mid_text = self.spellings.to_pylist()
        after_control = [
            "�".encode() if b"\x80" <= piece_bytes <= b"\xbf" else piece_bytes
            for piece_bytes in mid_text
        ]
        at_start = [
            (
                self._library.decode([piece_id]).encode()
                if piece_bytes.startswith(b" ")
                else piece_bytes
            )
            for piece_id, piece_bytes in enumerate(mid_text)
        ]
        return pa.array(mid_text + after_control + at_start, pa.binary())

    @cached_property
    def _joins(self) -> tuple[np.ndarray, np.ndarray]:
        """An index per code point (0 if it is in no multi-character piece), and a matrix of pairs adjacent in a piece."""
        bigram_code_points = np.frombuffer(
            "".join(self.neighbours).encode(_UTF_32), "<u4"
        )
        alphabet, char_indices = np.unique(bigram_code_points, return_inverse=True)
        code_point_to_index = np.zeros(
            len(self.symbol_of), np.min_scalar_type(len(alphabet))
        )
        code_point_to_index[alphabet] = np.arange(1, len(alphabet) + 1)
        adjacency = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        adjacency[char_indices[::2] + 1, char_indices[1::2] + 1] = True
        return code_point_to_index, adjacency

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into UTF-32 segments. Also return each text's first segment index, followed by the total count."""
        data = "".join(texts).encode(_UTF_32)
        text_offsets = np.cumsum([0, *map(len, texts)])
        code_point_to_index, adjacency = self._joins
        char_indices = code_point_to_index[
            np.minimum(np.frombuffer(data, "<u4"), len(code_point_to_index) - 1)
        ]
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~adjacency[char_indices[:-1], char_indices[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, text_offsets)

    def _remembered(self, segments: pa.Array) -> pa.ListArray:
        """Return the ids of distinct segments, encoding only cache misses. New results are cached if they fit."""
        cache_to_segment = (
            pc.index_in(self._stretches, segments).fill_null(len(segments)).to_numpy()
        )
        segment_to_cache = np.full(len(segments) + 1, -1)
        segment_to_cache[cache_to_segment] = np.arange(len(cache_to_segment))
        is_new = segment_to_cache[:-1] < 0
        segment_to_cache[:-1][is_new] = len(cache_to_segment) + np.arange(is_new.sum())
        new_segments = segments.filter(is_new)
        new_ids = self._merged(new_segments)
        if self.checked:
            self._check(new_segments, new_ids)
        all_ids = pa.concat_arrays([self._stretch_ids, new_ids])
        if (
            self._stretches.nbytes + new_segments.nbytes + all_ids.nbytes
            <= _MAX_REMEMBERED_BYTES
        ):
            self._stretches, self._stretch_ids = (
                pa.concat_arrays([self._stretches, new_segments]),
                all_ids,
            )
        return all_ids.take(segment_to_cache[:-1])

    def _merged(self, segments: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each segment. Characters left outside any piece use byte fallback, or else the unknown id."""
        code_points, starts, lengths = _join_with_sentinel(segments, self.fence)
        symbols = self.symbol_of[np.minimum(code_points, len(self.symbol_of) - 1)]
        is_unknown = symbols == NO_SYMBOL
        symbols[np.append(0, starts + lengths)] = NO_SYMBOL
        self.merges.apply(symbols, starts, lengths)

        oov_indices = np.flatnonzero(is_unknown | (symbols >= len(self.spellings)))
        id_counts = (symbols != NO_SYMBOL).astype(np.int64)
        if self.byte_ids is None:
            id_counts[oov_indices], fallback_ids = 1, self._library.unk_id()
        else:
            id_counts[oov_indices] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], code_points[oov_indices], "right"
            )
            fallback_ids = self.byte_ids[
                np.frombuffer(
                    code_points[oov_indices].tobytes().decode(_UTF_32).encode(),
                    np.uint8,
                )
            ]
        ids = np.repeat(symbols, id_counts)
        offsets = lengths_to_offsets(id_counts)
        ids[concat_ranges(offsets[oov_indices], id_counts[oov_indices])] = fallback_ids
        return to_list_array(ids, offsets[starts + lengths] - offsets[starts])

    def _check(self, segments: pa.Array, actual_ids: pa.ListArray) -> None:
        """Validate `actual_ids` against the library, which encodes the segments in sentinel-separated lines."""
        code_points, starts, _ = _join_with_sentinel(segments, self.fence)
        text = code_points.tobytes().decode(_UTF_32)
        line_offsets = [*starts[::_SEGMENTS_PER_LINE].tolist(), len(code_points)]
        lines = [text[start - 1 : end] for start, end in pairwise(line_offsets)]
        *prefix_ids, sentinel_id = self._library.encode(self.fence)
        encoded_lines = self._library.encode(lines, num_threads=1) if lines else []
        expected = np.fromiter(
            chain.from_iterable(line[len(prefix_ids) :] for line in encoded_lines),
            np.int32,
        )
        ids = actual_ids.values.to_numpy()
        if not np.array_equal(
            ids[ids != sentinel_id], expected[expected != sentinel_id]
        ):
            raise ValueError(
                "the sentencepiece library encodes otherwise: the model must be of the merge type"
            )


def _join_with_sentinel(
    segments: pa.Array, sentinel: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join segments with the sentinel around each. Return the code points and each segment's start and length."""
    lengths = pc.binary_length(segments).to_numpy() // 4
    separator = sentinel.encode(_UTF_32)
    data = separator.join([b"", *segments.to_numpy(zero_copy_only=False), b""])
    return np.frombuffer(data, "<u4"), lengths_to_offsets(lengths + 1) + 1, lengths


def _piece_to_bytes(processor: SentencePieceProcessor, number: int) -> bytes:
    piece = processor.id_to_piece(number)
    if processor.is_byte(number):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(number) or processor.is_unknown(number):
        return processor.decode([number]).encode()
    return piece.replace(SPACE_MARK, " ").encode()


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one U+FFFD per byte of an invalid sequence, unlike Python's `errors="replace"`."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
