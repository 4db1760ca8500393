"""Array helpers for code that runs inside tasks, on one Arrow batch at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 1_024


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `CHUNK_ROWS` rows with a total cost of at most `max_cost`.

    A row that exceeds `max_cost` gets its own slice.
    """
    cumulative_costs = np.concatenate([[0], np.cumsum(costs, dtype=np.int64)])
    start = 0
    while start < len(costs):
        max_stop = (
            np.searchsorted(
                cumulative_costs, cumulative_costs[start] + max_cost, "right"
            )
            - 1
        )
        stop = int(np.clip(max_stop, start + 1, start + CHUNK_ROWS))
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice non-null texts by byte size, so that memory use scales with the longest text rather than the batch."""
    return slice_by_cost(pc.binary_length(texts).to_numpy(), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(lengths_to_offsets(lengths), len(values)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return np.arange(len(values)) - np.repeat(*find_runs(values))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys, kind="stable")
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def matches(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two arrays on equality and return the matching indices into `probe_keys` and `sorted_keys`."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
    return np.repeat(np.arange(len(probe_keys)), counts), concat_ranges(starts, counts)
