"""Vectorized byte-pair encoding (BPE) merges, using an inverted index of pair positions."""

import heapq

import numpy as np

from tallydiff.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
    sum_by_run,
)

_TOMBSTONE = -1
_POSITIONS_PER_BATCH = 1 << 18


class MergeTable:
    """BPE merge lookup table. Row ``r`` holds the left, right and merged ids for rank ``r``."""

    def __init__(self, merges: np.ndarray):
        self.merges = merges
        keys = _encode_pair_keys(merges[:, 0], merges[:, 1])
        order = np.argsort(keys, kind="stable")
        # Prepend a sentinel below every key so the binary search always yields a valid index.
        self._keys = np.append(np.iinfo(np.int64).min, keys[order])
        self._ranks = np.append(_TOMBSTONE, order).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge."""
        keys = _encode_pair_keys(left, right)
        positions = np.searchsorted(self._keys, keys, side="right") - 1
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _TOMBSTONE
        )


class _PairIndex:
    """Priority queue of pending merge ranks, each with the positions where its pair was seen."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _TOMBSTONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        ranks, positions = ranks[order], positions[order]
        starts, lengths = find_equal_runs(ranks)
        for rank, start, n in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start : start + n])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.concatenate(self._positions.pop(rank))


def apply_merges(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to concatenated, non-empty words; return token ids and new word lengths.

    Each word in ``symbols`` is stored as a doubly linked list. Every iteration applies the lowest
    pending rank at all of its positions and reindexes only the adjacent pairs. Entries invalidated
    by an earlier merge are dropped lazily when their rank is popped.
    """
    sentinel = len(symbols)
    ids = np.append(symbols, _TOMBSTONE).astype(np.int32)
    all_positions = np.arange(sentinel + 1, dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = np.minimum(all_positions + 1, sentinel)
    offsets = lengths_to_offsets(lengths)
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = sentinel

    index = _PairIndex()
    for batch in np.array_split(all_positions, 1 + sentinel // _POSITIONS_PER_BATCH):
        index.add(table.ranks(ids[batch], ids[next_pos[batch]]), batch)
    while index:
        rank, positions = index.pop_lowest()
        left, right, merged = table.merges[rank]
        positions = positions[
            (ids[positions] == left) & (ids[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping_pairs(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        ids[positions], ids[right_positions] = merged, _TOMBSTONE
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        affected = np.sort(np.concatenate([prev_pos[positions], positions]))
        affected = affected[find_equal_runs(affected)[0]]
        index.add(table.ranks(ids[affected], ids[next_pos[affected]]), affected)
    is_live = ids[:sentinel] != _TOMBSTONE
    return ids[:sentinel][is_live], sum_by_run(is_live, lengths)


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair in each run of a repeated symbol, since adjacent pairs overlap."""
    run_starts = np.flatnonzero(
        np.append(True, next_pos[positions[:-1]] != positions[1:])
    )
    return positions[
        concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2 == 0
    ]


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
