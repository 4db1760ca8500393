"""BPE-style merging of adjacent symbols into pieces, in priority order.

Each text segment has a priority queue (the agenda) of all adjacent symbol pairs that form a piece. The pair with the
highest-scoring piece is merged first, and ties go to the leftmost. Each merge invalidates the overlapping pairs and
queues the pairs that the new piece forms with its neighbours. Merging stops when the queue is empty.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

NO_SYMBOL = -1
# Segments up to these lengths are bucketed and merged in vectorized batches. Each longer segment uses its own heap.
_WIDTHS = (4, 8, 16, 32, 128)
_NO_MERGE_RANK = 2**31 - 1
_POSITION_BITS = 32


@dataclass(frozen=True)
class Merges:
    """A merge table: sorted symbol `pairs`, each with its merged piece (`makes`) and rank (0 for the highest score)."""

    pairs: np.ndarray
    makes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, symbol_ids: Mapping[str, int], scores: Mapping[str, float]) -> "Merges":
        """Build the table from every split of a scored piece into two known symbols."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        entries = [
            (
                symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]],
                symbol_ids[piece],
                rank_by_score[score],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        ]
        # Append a sentinel greater than every pair so that binary search always returns a valid index.
        pairs, merged_ids, ranks = np.array(
            [*sorted(entries), (2**63 - 1, NO_SYMBOL, _NO_MERGE_RANK)]
        ).T
        return cls(pairs.copy(), merged_ids.astype(np.int32), ranks.astype(np.int32))

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each segment in place. A merged piece overwrites its left symbol, and the right becomes `NO_SYMBOL`.

        Every segment must be preceded and followed by `NO_SYMBOL`.
        """
        buckets = np.searchsorted(_WIDTHS, lengths)
        ranks, merged_ids = self._offers(symbols, np.roll(symbols, -1))
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols) - 1)
        for bucket, width in enumerate(_WIDTHS):
            in_bucket = buckets == bucket
            positions = starts[in_bucket, None] + np.minimum(
                np.arange(width), lengths[in_bucket, None]
            )
            while len(positions):
                best = positions[
                    np.arange(len(positions)), ranks[positions].argmin(axis=1)
                ]
                can_merge = ranks[best] != _NO_MERGE_RANK
                positions = positions[can_merge]
                best = best[can_merge]
                left = prev_pos[best]
                removed = next_pos[best]
                right = next_pos[next_pos[best]]
                symbols[best], symbols[removed], ranks[removed] = (
                    merged_ids[best],
                    NO_SYMBOL,
                    _NO_MERGE_RANK,
                )
                next_pos[best], prev_pos[right] = right, best
                ranks[left], merged_ids[left] = self._offers(
                    symbols[left], symbols[best]
                )
                ranks[best], merged_ids[best] = self._offers(
                    symbols[best], symbols[right]
                )
        for start, length in zip(
            starts[buckets == len(_WIDTHS)], lengths[buckets == len(_WIDTHS)]
        ):
            self._apply_by_heap(symbols[start - 1 : start + length + 1])

    def _offers(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each pair's rank (`_NO_MERGE_RANK` if it can't be merged) and merged piece id."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return (
            np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE_RANK),
            self.makes[indices],
        )

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.makes.tolist()))
        )

    def _apply_by_heap(self, segment: np.ndarray) -> None:
        """Merge one segment using a heap with lazy deletion: entries whose rank is stale are skipped when popped."""
        positions = np.arange(len(segment), dtype=np.int32)
        symbols, next_pos, prev_pos = map(
            memoryview, (segment, positions + 1, positions - 1)
        )

        def get_merge(pos: int) -> tuple[int, int]:
            return self._by_pair.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], (_NO_MERGE_RANK, NO_SYMBOL)
            )

        ranks, _ = self._offers(segment[:-1], segment[1:])
        heap = np.sort(
            (ranks.astype(np.int64) << _POSITION_BITS | positions[:-1])[
                ranks != _NO_MERGE_RANK
            ]
        ).tolist()
        while heap:
            queued_rank, best = divmod(heapq.heappop(heap), 1 << _POSITION_BITS)
            rank, piece = get_merge(best)
            if rank != queued_rank:
                continue
            removed = next_pos[best]
            symbols[best], symbols[removed] = piece, NO_SYMBOL
            next_pos[best], prev_pos[next_pos[removed]] = next_pos[removed], best
            for pos in (prev_pos[best], best):
                if (rank := get_merge(pos)[0]) != _NO_MERGE_RANK:
                    heapq.heappush(heap, rank << _POSITION_BITS | pos)
