"""Small NumPy and Arrow routines that tasks share."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run of these lengths starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs with these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs with these lengths, its place in its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists in one array, and each list's length."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(
        zero_copy_only=False
    ), lists.value_lengths().to_numpy().astype(np.int64)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_of: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Join small batches into tables of at least ``min_size``, by default in rows, but for the last one."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += size_of(batch)
        if size >= min_size:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)
