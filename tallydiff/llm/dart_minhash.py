"""DartMinHash signatures of weighted sets (Christiani 2020).

Each element has a weight-rank plane, divided into unit regions. A region's hash determines how many
darts (random points) it contains, their positions and their signature coordinates, so the darts are
the same for all sets. A dart hits a set if it lies below the element's weight, and the signature
keeps the minimum rank of the hits for each coordinate. Two signatures then match in a coordinate
with a probability equal to the sets' weighted Jaccard similarity.

The rank search stops once all coordinates are filled. That costs about
``max(weight, k log k)`` darts for ``k`` coordinates, compared with ``weight * k`` hashes in MinHash.
"""

import math

import numpy as np

from tallydiff.llm.arrays import (
    combine,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_by_run,
    uniform,
)
from tallydiff.llm.text_block import Grams

SIGNATURE_LENGTH = 128
# With this many darts, five sets in six have no coordinate left empty.
_TARGET_DART_COUNT = SIGNATURE_LENGTH * (math.log(SIGNATURE_LENGTH) + 2)
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])
# Dart hash layout, most significant bits first: rank in the region, height in the region, coordinate.
_RANK_BITS = 40
_HEIGHT_BITS = 17
_COORDINATE_BITS = 7
_EMPTY_RANK = np.iinfo(np.uint64).max


def compute_dart_signatures(elements: Grams, weights: np.ndarray) -> np.ndarray:
    """Return the minimum dart ranks, with one row per set and one column per coordinate.

    Each set needs at least one element. Its elements must be distinct and have positive weights.
    """
    signatures = np.full((len(elements.counts), SIGNATURE_LENGTH), _EMPTY_RANK)
    depths = np.ceil(_TARGET_DART_COUNT / sum_by_run(weights, elements.counts)).astype(
        np.int64
    )
    set_offsets = lengths_to_offsets(elements.counts)
    pending_sets = np.arange(len(signatures))
    n_passes = 0
    while len(pending_sets):
        element_ids = concat_ranges(
            set_offsets[pending_sets], elements.counts[pending_sets]
        )
        set_ids = np.repeat(pending_sets, elements.counts[pending_sets])
        hit_elements, coordinates, ranks = _generate_darts(
            elements.hashes[element_ids],
            weights[element_ids],
            n_passes * depths[set_ids],
            depths[set_ids],
        )
        np.minimum.at(
            signatures.ravel(),
            set_ids[hit_elements] * SIGNATURE_LENGTH + coordinates,
            ranks,
        )
        pending_sets = pending_sets[
            (signatures[pending_sets] == _EMPTY_RANK).any(axis=1)
        ]
        n_passes += 1
    return signatures


def _generate_darts(
    element_hashes: np.ndarray,
    weights: np.ndarray,
    start_ranks: np.ndarray,
    depths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, coordinate and rank of darts below each weight in a rank range."""
    n_regions = np.ceil(weights).astype(np.int64) * depths
    element_ids = lengths_to_run_ids(n_regions)
    weight_bins, rank_bins = np.divmod(concat_ranges(0, n_regions), depths[element_ids])
    rank_bins += start_ranks[element_ids]
    region_hashes = combine(
        element_hashes[element_ids], weight_bins << (64 - _RANK_BITS) | rank_bins
    )

    n_darts = np.searchsorted(_POISSON_CDF, uniform(region_hashes))
    region_ids = lengths_to_run_ids(n_darts)
    darts = combine(region_hashes[region_ids], concat_ranges(0, n_darts))
    heights = (darts >> _COORDINATE_BITS & (1 << _HEIGHT_BITS) - 1) / (
        1 << _HEIGHT_BITS
    )
    is_hit = heights < (weights[element_ids] - weight_bins)[region_ids]
    region_ids = region_ids[is_hit]
    darts = darts[is_hit]
    ranks = rank_bins[region_ids].astype(np.uint64) << _RANK_BITS | darts >> (
        64 - _RANK_BITS
    )
    return element_ids[region_ids], (darts & SIGNATURE_LENGTH - 1).view(np.int64), ranks
