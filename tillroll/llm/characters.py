"""Vectorized word splitting and hashing over a batch of texts stored as a single array of code points."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

# The fractional part of the golden ratio. It is odd, and therefore invertible modulo 2**64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the start offset of each text.

    A newline is inserted before each text, and two are appended at the end.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    code_points = np.frombuffer(
        "\n".join(["", *texts, "\n"]).encode("utf-32-le"), "<u4"
    )
    return code_points, np.cumsum(lengths + 1) - lengths


def build_character_table(
    predicate: Callable[[np.ndarray], np.ndarray], code_points: np.ndarray
) -> np.ndarray:
    """Build a lookup table of `predicate` (e.g. `numpy.strings.isalpha`) for all code points up to the highest given."""
    return predicate(np.arange(code_points.max() + 1, dtype=np.uint32).view("U1"))


def translate_code_points(
    code_points: np.ndarray, transform: Callable[[str], str]
) -> np.ndarray:
    """Apply `transform` (e.g. `str.lower`) to each code point, keeping only the first character to preserve offsets."""
    lookup_table = np.zeros(code_points.max() + 1, np.uint32)
    lookup_table[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        ord(transform(chr(code_point))[0])
        for code_point in distinct_code_points.tolist()
    ]
    return lookup_table.take(code_points)


def unaccented(character: str) -> str:
    """Strip the accents from a character."""
    base, *rest = unicodedata.normalize("NFD", character)
    return base if all(map(unicodedata.combining, rest)) else character


def find_word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of alphanumeric characters."""
    is_alnum = build_character_table(np.strings.isalnum, code_points).take(code_points)
    boundaries = np.flatnonzero(is_alnum[1:] != is_alnum[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def make_span_hasher(
    code_points: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps span start and end offsets to 64-bit hashes that depend only on span content."""
    powers = np.full(len(code_points) + 1, _HASH_MULTIPLIER, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros_like(powers)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    # Make the polynomial hash position-independent: shift it to the end of the array, then back by the array length.
    inverse_shift = np.uint64(pow(_HASH_MULTIPLIER, -len(code_points), 2**64))
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(code_points) - starts]
        * inverse_shift
    )


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine equal-length arrays element-wise into 64-bit hashes. The result depends on argument order."""
    combined = np.ones(1, np.uint64)
    for part in parts:
        combined = (
            combined ^ np.asarray(part).astype(np.uint64, copy=False)
        ) * np.uint64(_HASH_MULTIPLIER)
        combined ^= combined >> np.uint64(29)
    return combined
