"""Batches of texts stored as one byte array, with 64-bit hashes of their words and n-grams.

Words are delimited by ASCII whitespace, and null texts are treated as empty. Texts are processed in
small batches, so a task's memory usage scales with its longest text rather than its partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydiff.llm.arrays import (
    combine,
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_by_run,
    mix64,
    split_by_weight,
)

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITE_SPACE}]+"
# Small enough for the arrays derived from a block to fit in the CPU cache.
_BLOCK_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Grams(NamedTuple):
    """Flattened n-gram hashes of all texts in reading order, with the count for each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def windows(self, n: int, combine_fn: Callable = combine) -> "Grams":
        """Reduce each sliding window of ``n`` items in a text to one value with ``combine_fn``."""
        n_windows = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:n_windows]
        for shift in range(1, n):
            hashes = combine_fn(hashes, self.hashes[shift : shift + n_windows])
        counts = np.maximum(self.counts - n + 1, 0)
        return Grams(
            hashes[concat_ranges(lengths_to_offsets(self.counts)[:-1], counts)], counts
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's zero-based index among its duplicates and its frequency, per text."""
        keys = combine(self.hashes, lengths_to_run_ids(self.counts))
        order = np.argsort(keys)
        _, run_lengths = find_equal_runs(keys[order])
        occurrence_idx, frequencies = np.empty((2, len(keys)), np.int64)
        occurrence_idx[order] = concat_ranges(0, run_lengths)
        frequencies[order] = np.repeat(run_lengths, run_lengths)
        return occurrence_idx, frequencies

    def distinct(self) -> "Grams":
        """Deduplicate the items within each text."""
        is_first = self.occurrences()[0] == 0
        return Grams(self.hashes[is_first], sum_by_run(is_first, self.counts))


class TextBlock:
    """A batch of texts, with their UTF-8 bytes in ``data`` and their boundaries in ``offsets``."""

    def __init__(self, texts: pa.Array):
        filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]

    def per_text(self, byte_values: np.ndarray) -> np.ndarray:
        """Sum per-byte values within each text."""
        return sum_by_run(byte_values, np.diff(self.offsets))

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a word."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def opens_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def character_grams(self) -> tuple[Grams, Grams]:
        """Return character bigrams and trigrams as bit-packed code points."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unigrams = Grams(
            code_points.astype(np.uint64), self.per_text(self.opens_character())
        )
        return tuple(
            unigrams.windows(n, lambda acc, code_point: acc << 21 | code_point)
            for n in (2, 3)
        )

    def words(self) -> Grams:
        """Return the word hashes of each text."""
        return self.fingerprints(*self.runs(self.in_word()))

    def stems(self, lengths: Iterable[int]) -> Iterator[Grams]:
        """Yield hashes of ASCII-lowercased word prefixes for each length in bytes (at most 8).

        Words shorter than the prefix length are skipped.
        """
        starts, ends = self.runs(self.in_word())
        prefixes = _read_uint64_at(_ASCII_LOWER[self.data], starts)
        for length in lengths:
            long_enough = ends - starts >= length
            yield self._grams(
                mix64(prefixes[long_enough] & _LOW_BYTE_MASKS[length]),
                starts[long_enough],
            )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of selected bytes within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> Grams:
        """Hash ascending, non-empty byte ranges, eight bytes at a time."""
        n_chunks = (ends - starts + 7) // 8
        positions = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        remaining = np.repeat(ends, n_chunks) - positions
        chunks = (
            _read_uint64_at(self.data, positions)
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes = np.add.reduceat(
            combine(mix64(chunks), remaining), lengths_to_offsets(n_chunks)[:-1]
        )
        return self._grams(hashes, starts)

    def _grams(self, hashes: np.ndarray, starts: np.ndarray) -> Grams:
        return Grams(hashes, np.diff(np.searchsorted(starts, self.offsets)))


def text_slices(texts: pa.Array, block_bytes: int = _BLOCK_BYTES) -> list[slice]:
    """Group rows into slices of about ``block_bytes`` bytes without splitting any text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return split_by_weight(lengths + _ROW_OVERHEAD_BYTES, block_bytes)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = _BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield each row slice from :func:`text_slices` with its :class:`TextBlock`."""
    for rows in text_slices(texts, block_bytes):
        yield rows, TextBlock(texts[rows])


def _read_uint64_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))[positions]
