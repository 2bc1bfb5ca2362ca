"""Word shingling and exact weighted Jaccard similarity between bags (multisets) of shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydiff.llm.arrays import (
    combine,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_by_run,
)
from tallydiff.llm.text_block import Grams, TextBlock

_MATRIX_CELLS = 1 << 22


def build_shingles(texts: pa.Array, width: int) -> Grams:
    """Build shingles of ``width`` lowercase words. Shorter texts are padded to one shingle."""
    words = TextBlock(pc.utf8_lower(texts)).words()
    counts = np.maximum(words.counts, width)
    padded = np.zeros(counts.sum(), np.uint64)
    padded[concat_ranges(lengths_to_offsets(counts)[:-1], words.counts)] = words.hashes
    return Grams(padded, counts).windows(width)


def count_bag_items(bags: Grams) -> tuple[Grams, np.ndarray]:
    """Return each bag's distinct items and their frequencies."""
    occurrence_idx, frequencies = bags.occurrences()
    is_first = occurrence_idx == 0
    return (
        Grams(bags.hashes[is_first], sum_by_run(is_first, bags.counts)),
        frequencies[is_first],
    )


def pairwise_weighted_jaccard(bags: Grams) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity for a bounded number of non-empty bags.

    Tagging each item with its occurrence index turns the bags into sets. Intersection sizes are
    then a matrix product over the items that appear in at least two sets.
    """
    items = combine(bags.hashes, bags.occurrences()[0])
    order = np.argsort(items)
    _, doc_freqs = np.unique(items, return_counts=True)
    rows = lengths_to_run_ids(bags.counts)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)

    n_bags = len(bags.counts)
    intersections = np.zeros((n_bags, n_bags))
    batch_size = _MATRIX_CELLS // n_bags
    for start in range(0, len(doc_freqs), batch_size):
        batch = doc_freqs[start : start + batch_size]
        incidence = np.zeros((n_bags, len(batch)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(batch)]],
            lengths_to_run_ids(batch),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, bags.counts)
    return intersections / (bags.counts[:, None] + bags.counts - intersections)
