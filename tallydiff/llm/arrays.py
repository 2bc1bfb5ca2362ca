"""Task-local NumPy helpers for hashing and for variable-length runs of array elements."""

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    mixed = values + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Combine ``hashes`` with ``other`` element-wise into order-sensitive hashes."""
    return mix64(
        hashes * _GOLDEN_RATIO + np.asarray(other).astype(np.uint64, copy=False)
    )


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a float in [0, 1). The result is deterministic across task retries."""
    return (hashes >> 11) * 2.0**-53


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of contiguous runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_run(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices of total weight at most ``limit``, excluding their last item."""
    starts, lengths = find_equal_runs(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, start + n) for start, n in zip(starts.tolist(), lengths.tolist())
    ]
