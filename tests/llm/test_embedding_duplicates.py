"""Test embedding near-duplicate detection against a double-precision all-pairs comparison."""

import math

import numpy as np
import pytest

from tallydiff.llm.embedding_duplicates import (
    find_embedding_components,
    compute_principal_bases,
    find_candidate_rows,
)
from tests.llm.corpora import reference_components, with_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(dimensions):
    """Generate random vectors, a third of them in one loose cluster, with many exact duplicates."""
    rng = np.random.default_rng(dimensions)
    background = rng.normal(size=(300, dimensions)) * np.linspace(3, 0.5, dimensions)
    cluster = (
        l2_normalize(background[:1])
        + rng.normal(size=(200, dimensions)) * 0.4 / dimensions**0.5
    )
    return rng.permutation(
        np.concatenate([background, cluster, background[[1] * 60], cluster[:30]])
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("dimensions, threshold", [(4, 0.98), (48, 0.9)])
def test_neighbor_counts_and_components_match_brute_force(spark, dimensions, threshold):
    vectors = make_clustered_vectors(dimensions)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()) - 1, root, root == i) for i, root in roots.items()
    ]
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    assert_same_rows(
        find_embedding_components(embeddings_df, threshold, tile_size=40), expected
    )


def test_single_large_tile_counts_each_pair_once(spark):
    vectors = 1 + np.random.default_rng(0).random((600, 3)) / 10
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    assert_same_rows(
        find_embedding_components(embeddings_df),
        [(i, 599, 0, i == 0) for i in range(600)],
    )


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    parallel = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e299], [1e-320, 0.0]]
    singletons = [*invalid, *invalid, [1.0, 0.0, 0.0], [1.0], [-1.0, 0.0]]
    rows = [
        *enumerate(singletons),
        *enumerate(parallel, -4),
        (-4, parallel[0]),
        (None, parallel[0]),
    ]
    expected = [(i, 0, i, True) for i in range(len(singletons))]
    expected += [(i, 3, -4, i == -4) for i in range(-4, 0)]
    embeddings_df = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    assert_same_rows(find_embedding_components(embeddings_df), expected)


def test_principal_axes_and_suffix_norms_prune_all_but_matching_pair(spark):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(400, 64)) * np.linspace(0.2, 2, 64))
    vectors[205] = l2_normalize(vectors[[3]] + rng.normal(size=64) / 20)
    basis = compute_principal_bases(
        make_df(spark, zip(vectors.tolist()), "vector array<double>")
    )[64]
    rotated = (vectors @ basis.axes).astype(np.float32)
    assert basis.checkpoints[-1] < 32
    rows, columns = find_candidate_rows(
        rotated[:200], rotated[200:], basis.checkpoints, 0.9
    )
    assert (rows.tolist(), columns.tolist()) == ([3], [5])
