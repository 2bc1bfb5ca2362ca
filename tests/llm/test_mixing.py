"""Test source mixing against reference targets and verify that words round-trip."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydiff.llm.mixing import (
    MixLayout,
    compute_document_sizes,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    plan_mix,
    compute_source_targets,
)
from tallydiff.llm.queries import source_mix
from tallydiff.plans.workspace import materialize
from tallydiff.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, to_tuples

LAYOUT = MixLayout(block_words=16, shard_blocks=50, seed=3)


def make_unique_text(doc_id, size):
    return "\n".join(f"{doc_id}:{i}" for i in range(size))


DOCS = [
    *((i, make_unique_text(i, i % 70), "hot") for i in range(600)),
    *((i, make_unique_text(i, 40), None) for i in range(600, 700)),
    (700, make_unique_text(700, 3001), "book"),
    (701, make_unique_text(701, 10), "unweighted"),
    (702, None, "silent"),
]
WEIGHTS = [
    ("hot", 1.0),
    (None, 0.25),
    (None, 0.25),
    ("book", 9.0),
    ("silent", 1.0),
    ("gone", 5.0),
]


def reference_mix_targets(sizes, weights, budget):
    capped = set()
    while True:
        remaining = budget - sum(2 * sizes[source] for source in capped)
        active_weights = {s: w for s, w in weights.items() if s not in capped}
        targets = {
            s: remaining * w / sum(active_weights.values())
            for s, w in active_weights.items()
        }
        if not (
            over_cap := {s for s, target in targets.items() if target > 2 * sizes[s]}
        ):
            return targets | {source: 2.0 * sizes[source] for source in capped}
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    rows = [*DOCS, DOCS[5], (None, "no id", "hot")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string, source string")
    )
    sizes = compute_document_sizes(docs)
    targets = compute_source_targets(
        sizes, make_df(spark, WEIGHTS, "source string, weight double"), 0.8, 2
    )
    return docs, sizes, targets, materialize(plan_mix(sizes, targets, LAYOUT), "plan")


@pytest.mark.usefixtures("as_if_large")
def test_source_mix_meets_redistributed_targets(spark, tmp_path):
    rng = random.Random(1)
    names = ["", "B", "a", "a10", "a2", "\uffee", "\U0001f600", None]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(i, rng.randrange(400)) for i in range(300)),
    ]
    sources = rng.choices(names, [1, 40, 3, 1, 8, 2, 1, 4], k=len(texts))
    rows = [
        (i, text, "en", source) for i, (text, source) in enumerate(zip(texts, sources))
    ]
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(split_words(text))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = reference_mix_targets(sizes, weights, 1.5 * sizes.total())

    result = source_mix(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    expected = [
        (i, len(split_words(text)), sizes[s], targets[s]) for i, text, _, s in rows
    ]
    assert_same_rows(result.select(range(4)), expected)
    sampled_by_source = Counter()
    for _, size, _, _, sampled_words, source in to_tuples(result):
        assert 0 <= sampled_words <= 2 * size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(targets, abs=0.5)


def test_blocks_meet_source_targets_and_sample_words_evenly(mix):
    docs, _, targets, plan = mix
    word_counts = defaultdict(Counter)
    short_blocks = Counter()
    slots = defaultdict(list)
    for shard, slot, source, words in to_tuples(build_mixed_blocks(docs, plan)):
        word_counts[source].update(words)
        short_blocks[source] += len(words) != LAYOUT.block_words
        slots[shard].append(slot)
    assert max(short_blocks.values()) <= 2
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )

    # The budget is 80% of 27,111 words. "book" is capped at two epochs; the rest is split 2:1.
    expected = {
        "book": 6002,
        "hot": 10_457.867,
        None: 5228.933,
        "silent": 0,
        "unweighted": 0,
    }
    assert dict(to_tuples(targets.select("source", "target"))) == pytest.approx(
        expected, abs=0.01
    )
    for source in ("book", "hot", None):
        counts = [
            word_counts[source][word]
            for _, t, s in DOCS
            if s == source
            for word in split_words(t)
        ]
        assert sum(counts) == word_counts[source].total() == round(expected[source])
        assert max(counts) - min(counts) <= 1


def test_source_counts_per_shard_have_multinomial_variance(mix):
    blocks = mix[3].select("shard", "slot", "source").distinct()
    counts = blocks.groupBy("shard").agg(
        F.count_if(F.col("source") == "hot"), F.count("*")
    )
    n_hot, n_slots = np.array(to_tuples(counts))[:, 1:].T
    share = n_hot.sum() / n_slots.sum()
    assert (
        0.4
        < np.mean((n_hot - share * n_slots) ** 2 / (n_slots * share * (1 - share)))
        < 2
    )


def test_mixed_documents_and_blocks_contain_same_words(mix):
    docs, _, _, plan = mix
    mixed = build_mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    rows = to_tuples(mixed.select("doc_id", "text"))
    block_words = to_tuples(build_mixed_blocks(docs, plan).select(F.explode("words")))
    assert Counter(
        (word,) for _, text in rows for word in split_words(text)
    ) == Counter(block_words)
    assert rows.count(DOCS[700][:2]) == 2


def test_mix_plan_is_independent_of_partitioning(spark, mix):
    _, sizes, targets, plan = mix
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_same_rows(
            plan_mix(sizes.repartition(5), targets, LAYOUT), to_tuples(plan)
        )


def test_permute_index_is_bijective_and_uncorrelated_across_seeds(spark):
    sizes = make_df(
        spark, [(n, seed) for n in (1, 2, 7, 300) for seed in (1, 2)], "n int, seed int"
    )
    n = F.col("n")
    permuted = F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: permute_index(i, n, F.col("seed"))
    )
    rows = to_tuples(sizes.select("n", permuted))
    assert all(sorted(indices) == list(range(size)) for size, indices in rows)
    correlations = np.corrcoef(
        [range(300), *(indices for size, indices in rows if size == 300)]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.2
