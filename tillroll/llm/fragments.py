"""Mergeable token alignments between two tokenizers, A and B, over a byte range.

Token end offsets shared by both tokenizers split the two sequences into aligned groups. A byte range may start or end
inside a group, so its fragment consists of an open prefix, closed groups and an open suffix. Adding two fragments
merges the suffix of the first with the prefix of the second. Addition is associative and has an identity, so fragments
can be combined in a tree reduction of any shape.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import to_list_array

GROUPS_AT_ONCE = 2**18
# Item size in bytes and element count for each of a fragment's four arrays.
_HEADER_FORMAT = "<" + "BI" * 4


@dataclass(frozen=True, eq=False)
class Fragment:
    """The ids of the tokens that end in a byte range, and the token counts between consecutive shared boundaries.

    The first size is the open prefix, the last is the open suffix, and the rest are closed groups. A range with no
    shared boundary has a single size, open at both ends. A complete text ends on a boundary, so its suffix is empty.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    @classmethod
    def of(
        cls,
        a_ids: np.ndarray,
        a_ends: np.ndarray,
        b_ids: np.ndarray,
        b_ends: np.ndarray,
    ) -> "Fragment":
        """Build a fragment from the ids and ascending end offsets of the tokens that end in a range."""
        b_indices = np.searchsorted(b_ends, a_ends)
        cuts = np.flatnonzero(np.append(b_ends, -1)[b_indices] == a_ends)
        return cls(
            a_ids,
            b_ids,
            _cuts_to_sizes(cuts + 1, len(a_ids)),
            _cuts_to_sizes(b_indices[cuts] + 1, len(b_ids)),
        )

    def __add__(self, other: "Fragment") -> "Fragment":
        return Fragment(
            np.concatenate([self.a_ids, other.a_ids]),
            np.concatenate([self.b_ids, other.b_ids]),
            _merge_group_sizes(self.a_sizes, other.a_sizes),
            _merge_group_sizes(self.b_sizes, other.b_sizes),
        )

    def groups(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the A ids and B ids of each aligned group in a complete text."""
        sides = ((self.a_ids, self.a_sizes), (self.b_ids, self.b_sizes))
        return tuple(
            to_list_array(ids.astype(np.int32), sizes[:-1]) for ids, sizes in sides
        )

    def parts(self) -> Iterator["Fragment"]:
        """Split a complete text into smaller complete fragments, to bound memory use regardless of text length."""
        a_start = b_start = 0
        for first_group in range(0, max(len(self.a_sizes) - 1, 1), GROUPS_AT_ONCE):
            chunk = slice(first_group, first_group + GROUPS_AT_ONCE)
            a_sizes, b_sizes = (
                np.append(sizes[:-1][chunk], 0)
                for sizes in (self.a_sizes, self.b_sizes)
            )
            a_end = a_start + a_sizes.sum()
            b_end = b_start + b_sizes.sum()
            yield Fragment(
                self.a_ids[a_start:a_end], self.b_ids[b_start:b_end], a_sizes, b_sizes
            )
            a_start, b_start = a_end, b_end

    def written(self, id_table: np.ndarray) -> bytes:
        """Format the groups of a complete text as `a1,a2|b1;a3|b2,b3`.

        `id_table` comes from `build_decimal_id_table` and must cover both vocabularies.
        """
        sizes = (
            np.column_stack([self.a_sizes[:-1], self.b_sizes[:-1]])
            .ravel()
            .astype(np.int64)
        )
        from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        cells = np.empty(len(from_b), id_table.dtype)
        cells[~from_b], cells[from_b] = id_table.take(self.a_ids), id_table.take(
            self.b_ids
        )
        separators = cells.view("S1")[id_table.itemsize - 1 :: id_table.itemsize]
        group_ends = np.cumsum(sizes) - 1
        separators[:], separators[group_ends[::2]], separators[group_ends[1::2]] = (
            b",",
            b"|",
            b";",
        )
        return cells.tobytes().translate(None, b"\0")[:-1]

    def links(
        self, a_lengths: np.ndarray, b_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all overlapping A and B token pairs in a complete text, given each id's byte length."""
        a_ends = np.cumsum(a_lengths[self.a_ids])
        b_ends = np.cumsum(b_lengths[self.b_ids])
        # Each overlap ends where one of its tokens ends; the other token is the first to end at or after that offset.
        b_at_a_end = np.searchsorted(b_ends, a_ends)
        a_at_b_end = np.searchsorted(a_ends, b_ends)
        ends_inside_a = a_ends[a_at_b_end] != b_ends
        a_linked = self.a_ids[a_at_b_end[ends_inside_a]]
        b_linked = self.b_ids[b_at_a_end]
        return np.concatenate([self.a_ids, a_linked]), np.concatenate(
            [b_linked, self.b_ids[ends_inside_a]]
        )

    def packed(self) -> bytes:
        """Serialize for storage and shuffles, downcasting each array to the smallest unsigned dtype that fits."""
        arrays = (self.a_ids, self.b_ids, self.a_sizes, self.b_sizes)
        downcast = [
            array.astype(f"<u{np.min_scalar_type(array.max(initial=0)).itemsize}")
            for array in arrays
        ]
        header = struct.pack(
            _HEADER_FORMAT,
            *(field for array in downcast for field in (array.itemsize, len(array))),
        )
        return b"".join([header, *downcast])

    @classmethod
    def unpacked(cls, data: bytes) -> "Fragment":
        """Deserialize the output of `packed`."""
        header = struct.unpack_from(_HEADER_FORMAT, data)
        offset = struct.calcsize(_HEADER_FORMAT)
        arrays = []
        for item_bytes, count in zip(header[::2], header[1::2]):
            arrays.append(np.frombuffer(data, f"<u{item_bytes}", count, offset))
            offset += item_bytes * count
        return cls(*arrays)


EMPTY_FRAGMENT = Fragment(*np.zeros((2, 0), np.uint8), *np.zeros((2, 1), np.uint8))


def build_decimal_id_table(count: int) -> np.ndarray:
    """Return the decimal digits of each id below `count` (at most ten million), right-padded with NULs to 8 bytes."""
    return np.arange(count).astype("S8").view(np.uint64)


def _cuts_to_sizes(cuts: np.ndarray, count: int) -> np.ndarray:
    bounds = np.concatenate([[0], cuts, [count]])
    return bounds[1:] - bounds[:-1]


def _merge_group_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [left[:-1], [int(left[-1]) + int(right[0])], right[1:]],
        dtype=np.uint32,
        casting="unsafe",
    )
