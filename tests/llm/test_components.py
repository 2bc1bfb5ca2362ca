"""Test connected components against a label propagation reference."""

import random

import numpy as np
import pytest

from tallydiff.llm.components import UnionFind, connected_components
from tests.llm.corpora import reference_components
from tests.support import assert_same_rows, make_df


def make_graph_edges():
    rng = random.Random(1)
    path_nodes = rng.sample(range(100), 100)
    star_edges = [(399, leaf) for leaf in range(100, 250)]
    sparse_edges = [
        (rng.randrange(250, 399), rng.randrange(250, 399)) for _ in range(100)
    ]
    return [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *star_edges,
        *sparse_edges,
        (400, 400),
    ]


def test_union_find_root_is_smallest_node_in_component():
    edges = make_graph_edges()
    union_find = UnionFind(401)
    for batch in np.array_split(np.array(edges), 5):
        union_find.link(*batch.T)
    assert dict(enumerate(union_find.roots)) == reference_components(range(401), edges)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_path_star_and_sparse_graphs(spark):
    edges = make_graph_edges()
    expected = [
        pair
        for pair in reference_components(range(401), edges).items()
        if pair[0] > pair[1]
    ]
    edges_df = make_df(spark, [*edges, (None, 1)], "x bigint, y bigint")
    assert_same_rows(connected_components(edges_df), expected)
