"""Test near-duplicate detection against exact all-pairs similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallydiff.llm import near_duplicates, shingles
from tallydiff.llm.dart_minhash import compute_dart_signatures
from tallydiff.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallydiff.llm.text_block import Grams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    reference_components,
    split_words,
)
from tests.support import assert_same_rows


def bag(text):
    words = split_words((text or "").lower())
    return Counter(" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def multiset_jaccard(left, right):
    intersection = sum(
        min(left[item], right[item]) for item in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def reference_duplicate_clusters(texts):
    bags = list(map(bag, texts))
    pairs = combinations(range(len(bags)), 2)
    edges = [(a, b) for a, b in pairs if multiset_jaccard(bags[a], bags[b]) >= 0.8]
    return [
        (i, root, i == root)
        for i, root in reference_components(range(len(bags)), edges).items()
    ]


def make_near_duplicate_texts():
    """Build exact duplicates, near-threshold variants, chained edits and texts sharing a passage."""
    original = random_text(1, 150)
    passage = random_text(2, 100)
    long_text = random_text(3, 40_000)
    chain = [random_text(4, 120)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    exactly_at_threshold = random_text(5, 104).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 40,
        *(apply_random_edits(original, seed, 1 + seed % 5) for seed in range(150)),
        *(apply_random_edits(random_text(6, 150), seed, 2) for seed in range(60)),
        *chain,
        *(f"{passage} {random_text(100 + n, 8 + n)}" for n in range(60)),
        *(" ".join(exactly_at_threshold[:n]) for n in (104, 84, 67)),
        *(random_text(seed, 50) for seed in range(200, 260)),
        long_text,
        apply_random_edits(long_text, 0, 300),
        original.upper().replace(" ", "\n"),
        "echo " * 2000,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    "cramped", [False, True], ids=["default sizes", "tiny packs and cells"]
)
def test_clusters_match_brute_force(spark, request, monkeypatch, cramped):
    if cramped:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(near_duplicates, "_PACK_SHINGLES", 4096)
        monkeypatch.setattr(near_duplicates, "_CELL_SIDE", 24)
        monkeypatch.setattr(near_duplicates, "_MOST_BROADCAST_IDS", 0)
    texts = make_near_duplicate_texts()
    clusters = cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(clusters, reference_duplicate_clusters(texts))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (-3, apply_random_edits(text, 1, 1)),
        (8, "a b"),
        (8, "a b"),
        (None, "c"),
        (9, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [rows[1], rows[2], rows[5]])


@pytest.mark.parametrize("n_elements, scale", [(1, 3), (30, 0.2), (30, 40), (3000, 2)])
def test_signature_collision_rate_matches_weighted_jaccard(n_elements, scale):
    rng = np.random.default_rng(n_elements)
    n_pairs = 60
    hashes = rng.integers(2**64, size=n_pairs * n_elements, dtype=np.uint64)
    sets = Grams(hashes, np.full(n_pairs, n_elements))
    weights = scale * rng.uniform(0.1, 1, (2, n_pairs, n_elements))
    left, right = (compute_dart_signatures(sets, side.ravel()) for side in weights)
    exact = weights.min(axis=0).sum(axis=1) / weights.max(axis=0).sum(axis=1)
    z_scores = ((left == right).mean(axis=1) - exact) / np.sqrt(
        exact * (1 - exact) / left.shape[1]
    )
    assert abs(z_scores.mean()) < 0.5
    assert 0.6 < z_scores.std() < 1.4


def test_chunked_pairwise_jaccard_matches_brute_force(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 200)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(40)]
    expected = [
        [multiset_jaccard(bag(left), bag(right)) for right in texts] for left in texts
    ]
    assert (
        shingles.pairwise_weighted_jaccard(
            shingles.build_shingles(pa.array(texts), 5)
        ).tolist()
        == expected
    )
