"""Build a skip-chain CRF graph from texts, with one node per word and its features, chain edges and stem group."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import concat_ranges, find_runs
from tillroll.llm.characters import (
    build_character_table,
    to_code_points,
    combine_hashes,
    make_span_hasher,
    translate_code_points,
    unaccented,
    find_word_bounds,
)
from tillroll.llm.lexicon import Lexicon
from tillroll.llm.skip_chain import CAPITAL, COMMON, UNLABELED, Graph

_NO_WORD, _LOWER, _CAPITALISED, _UPPER, _INITIAL, _NUMBER, _MIXED = range(7)
# Edge types between a word and its predecessor: separated by other punctuation or a newline, separated by a space,
# joined by a hyphen or apostrophe, within a candidate name phrase, or continuing a number with another digit group.
CHAIN_TYPES = PARTED, _SPACED, _TIGHT, _IN_PHRASE, _IN_NUMBER = range(5)

# Words share a stem if they differ only in case, accents and a suffix of up to three of these letters. That covers
# plurals and most gender and case inflections. A stem keeps at least four letters, or three before a final s.
_ENDINGS = "aeiosuy"
_LONGEST_ENDING = 3
_SHORTEST_STEM = 4
# Number of words before a word's phrase that are available as context.
_CONTEXT_WINDOW = 3
_LINE_BREAK = ord("\n") << 32 | ord("\n")
_NAME_PARTS = ("given", "family", "particle")

# (text index, label, start, end), with offsets relative to that text.
Span = tuple[int, int, int, int]


@dataclass(frozen=True)
class Words:
    """The alphanumeric runs in a batch of texts, each with its text index and offsets into the concatenated `points`."""

    points: np.ndarray
    text_starts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Extract all words from the texts, regardless of word shape."""
        code_points, text_starts = to_code_points(texts)
        starts, ends = find_word_bounds(code_points)
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(starts, text_starts), append=len(starts)),
        )
        return cls(code_points, text_starts, text_indices, starts, ends)

    def labels(self, spans: Sequence[Span]) -> np.ndarray:
        """Return the label of the last span that overlaps each word, or `UNLABELED` if none does."""
        text_indices, span_labels, span_starts, span_ends = (
            np.array(spans, np.int64).reshape(-1, 4).T
        )
        first_words = np.searchsorted(
            self.ends, self.text_starts[text_indices] + span_starts, "right"
        )
        word_counts = np.maximum(
            np.searchsorted(self.starts, self.text_starts[text_indices] + span_ends)
            - first_words,
            0,
        )
        labels = np.full(len(self.starts), UNLABELED)
        labels[concat_ranges(first_words, word_counts)] = np.repeat(
            span_labels, word_counts
        )
        return labels

    def graph(
        self, lexicon: Lexicon, known_labels: np.ndarray, in_local_part: np.ndarray
    ) -> Graph:
        """Build the graph, with chain edges between consecutive words. `in_local_part` flags words before an email's @."""
        shapes = self._shapes()
        lowercased = translate_code_points(self.points, str.lower)
        word_hashes = make_span_hasher(lowercased)(self.starts, self.ends)
        normalized = translate_code_points(lowercased, unaccented)
        stem_hashes = combine_hashes(
            self.owners,
            make_span_hasher(normalized)(self.starts, self._stem_ends(normalized)),
        )
        classes, is_ordinary = lexicon.look_up(word_hashes)
        # A lowercase word after a number, such as "ms", is a unit, so clear its lexicon class.
        classes[1:][
            (shapes[1:] == _LOWER)
            & (shapes[:-1] == _NUMBER)
            & (self.owners[1:] == self.owners[:-1])
        ] = 0
        is_capitalised = (shapes >= _CAPITALISED) & (shapes <= _INITIAL)
        is_name_part = np.isin(classes, lexicon.numbers(*_NAME_PARTS))
        is_name_candidate = (
            is_capitalised & ((classes == 0) | (shapes == _INITIAL)) | is_name_part
        )
        separators, edge_types = self._links(shapes, is_name_candidate)
        features = _extract_features(
            self,
            word_hashes,
            shapes,
            classes,
            is_ordinary,
            separators,
            edge_types,
            stem_hashes,
            in_local_part,
        )
        edge_targets = np.flatnonzero(self.owners[1:] == self.owners[:-1]) + 1
        chain_edges = np.stack([edge_targets - 1, edge_targets])
        is_common = (
            is_ordinary
            | ~np.isin(classes, [0, *lexicon.numbers("given", "family")])
            | (self.ends - self.starts == 1)
        )
        word_flags = CAPITAL * is_capitalised + COMMON * is_common
        return Graph(
            features,
            known_labels,
            stem_hashes,
            word_hashes,
            word_flags,
            chain_edges,
            edge_types[edge_targets],
        )

    def _shapes(self) -> np.ndarray:
        """Classify each word's shape from its first and last characters."""
        is_upper, is_digit = (
            build_character_table(predicate, self.points)
            for predicate in (np.strings.isupper, np.strings.isdigit)
        )
        first_char = self.points[self.starts]
        last_char = self.points[self.ends - 1]
        conditions = {
            _NUMBER: is_digit[first_char] & is_digit[last_char],
            _MIXED: is_digit[first_char] | is_digit[last_char],
            _INITIAL: is_upper[first_char] & (self.ends - self.starts == 1),
            _UPPER: is_upper[first_char] & is_upper[last_char],
            _CAPITALISED: is_upper[first_char],
        }
        return np.select(
            list(conditions.values()),
            np.array(list(conditions), np.uint8),
            np.uint8(_LOWER),
        )

    def _stem_ends(self, normalized: np.ndarray) -> np.ndarray:
        is_suffix_char = build_character_table(
            lambda characters: np.isin(characters, list(_ENDINGS)), normalized
        )
        ends = self.ends - (
            (normalized[self.ends - 1] == ord("s"))
            & (self.ends - self.starts >= _SHORTEST_STEM)
        )
        for _ in range(_LONGEST_ENDING - 1):
            ends = ends - (
                is_suffix_char[normalized[ends - 1]]
                & (ends - self.starts > _SHORTEST_STEM)
            )
        return ends

    def _links(
        self, shapes: np.ndarray, is_name_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the separator before each word (its first and last characters, noting any newline) and the edge type."""
        previous_end = np.append(0, self.ends[:-1])[: len(self.ends)]
        width = self.starts - previous_end
        first_char = self.points[previous_end]
        last_char = self.points[self.starts - 1]
        has_newline = np.zeros(len(width) + 1, bool)
        has_newline[
            np.searchsorted(self.starts, np.flatnonzero(self.points == ord("\n")))
        ] = True
        first_char[find_runs(self.owners)[0]], last_char[has_newline[:-1]] = ord(
            "\n"
        ), ord("\n")

        def starts_with(characters: str) -> np.ndarray:
            return np.isin(first_char, list(map(ord, characters))) & ~has_newline[:-1]

        after_initial = (
            (np.roll(shapes, 1) == _INITIAL) & starts_with(".") & (width <= 2)
        )
        is_spaced = starts_with(" \xa0") & (width == 1)
        is_joined = starts_with("-'’") & (width == 1)
        is_digit_group = (
            (shapes == _NUMBER)
            & (np.roll(shapes, 1) == _NUMBER)
            & starts_with(" \xa0-./)")
            & (width <= 2)
        )
        conditions = {
            _IN_NUMBER: is_digit_group & ((first_char != ord(".")) | (width == 1)),
            _IN_PHRASE: is_name_candidate
            & np.roll(is_name_candidate, 1)
            & (is_spaced | is_joined | after_initial),
            _TIGHT: is_joined,
            _SPACED: is_spaced,
        }
        return first_char.astype(np.uint64) << np.uint64(32) | last_char, np.select(
            list(conditions.values()), list(conditions)
        )


def _extract_features(
    words: Words,
    word_hashes: np.ndarray,
    shapes: np.ndarray,
    classes: np.ndarray,
    is_ordinary: np.ndarray,
    separators: np.ndarray,
    edge_types: np.ndarray,
    stem_hashes: np.ndarray,
    in_local_part: np.ndarray,
) -> np.ndarray:
    """Compute hashed features for each word from the word itself, its neighbours, its phrase and the phrase's context."""
    num_words = len(shapes)
    # Pad between texts so that context windows never cross a text boundary.
    positions = np.arange(num_words) + _CONTEXT_WINDOW * (words.owners + 1)

    def pad(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(
            num_words + _CONTEXT_WINDOW * (len(words.text_starts) + 1), values.dtype
        )
        padded[positions] = values
        return padded

    tags = classes * 2 + is_ordinary
    word_at, shape_at, tag_at, class_at, separator_at = map(
        pad, (word_hashes, shapes, tags, classes, separators)
    )
    # Treat the end of a text as a line break.
    separator_at[separator_at == 0] = _LINE_BREAK
    phrase_starts, phrase_lengths = find_runs(np.cumsum(edge_types < _IN_PHRASE))
    first, last = (
        np.repeat(positions[phrase_starts] + offset, phrase_lengths)
        for offset in (0, phrase_lengths - 1)
    )

    def reduce_by_phrase(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reduction.reduceat(values, phrase_starts), phrase_lengths)

    stem_ids = pa.array(stem_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(stem_ids)[stem_ids] > 1
    occurs_lowercase = (np.bincount(stem_ids, (shapes == _LOWER) & ~in_local_part) > 0)[
        stem_ids
    ]
    _, stem_run_lengths = find_runs(stem_hashes)
    digit_counts = np.where(
        shapes == _NUMBER, np.minimum(words.ends - words.starts, 20), 0
    )
    number_format = reduce_by_phrase(
        np.add, digit_counts << 5 * np.minimum(positions - first, 11)
    )
    size_bucket = np.minimum(last - first, 3)
    all_ordinary = reduce_by_phrase(np.minimum, is_ordinary)
    # Use one shape per phrase so that all its words share the same context features.
    phrase_shape = reduce_by_phrase(
        np.maximum,
        np.where((shapes == _UPPER) | (shapes == _INITIAL), _CAPITALISED, shapes),
    )
    word_key = combine_hashes(shapes, tags)
    phrase_key = combine_hashes(phrase_shape, size_bucket > 0, all_ordinary)
    next_separator = separator_at[positions + 1]
    prev_class = class_at[first - 1]
    next_class = class_at[last + 1]
    left_boundary = combine_hashes(phrase_shape, separator_at[first])
    right_boundary = combine_hashes(phrase_shape, separator_at[last + 1])
    templates = [
        (shapes, is_ordinary),
        (word_key,),
        (shapes, word_hashes),
        (word_key, edge_types, tag_at[positions - 1], shape_at[positions - 1]),
        (
            word_key,
            np.roll(edge_types, -1),
            tag_at[positions + 1],
            shape_at[positions + 1],
        ),
        (shapes, separators, shape_at[positions - 1]),
        (shapes, next_separator, shape_at[positions + 1]),
        (phrase_shape, tag_at[first], size_bucket, number_format),
        (
            phrase_shape,
            tag_at[last],
            size_bucket,
            np.minimum(reduce_by_phrase(np.add, digit_counts), 20),
        ),
        (left_boundary, prev_class),
        (left_boundary, prev_class, all_ordinary),
        (shapes, size_bucket, shape_at[first - 1], shape_at[last + 1]),
        (phrase_key, prev_class),
        (left_boundary, word_at[first - 1]),
        (phrase_shape, word_at[first - 2], word_at[first - 1]),
        (left_boundary, prev_class, tag_at[first - 2], separator_at[first - 1]),
        (left_boundary, prev_class, shape_at[first - 2], shape_at[first - 1]),
        (phrase_shape, class_at[first - 3], class_at[first - 2], prev_class),
        (left_boundary, prev_class, right_boundary),
        (right_boundary, next_class, shape_at[last + 1] == _LOWER),
        (phrase_key, next_class),
        # A lowercase occurrence of the same stem explains a sentence-initial capital, but rarely one after a title.
        (left_boundary, occurs_lowercase, prev_class > 0),
        (
            in_local_part,
            np.where(in_local_part, tags * 4 + occurs_lowercase * 2 + is_repeated, 0),
        ),
        (
            phrase_shape,
            np.searchsorted([1, 2, 4], np.repeat(stem_run_lengths, stem_run_lengths)),
            size_bucket > 0,
        ),
    ]
    return np.stack(
        [
            combine_hashes(template_id << 48, *parts)
            for template_id, parts in enumerate(templates)
        ]
    )
