"""Test the Pitman-Yor model's counts and probabilities, and its sampler against enumeration."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallydiff.llm.language_model import (
    SamplingConfig,
    fit_language_model,
    score_documents,
)
from tallydiff.llm.parcels import partition_by_shard, unpack
from tallydiff.llm.queries import language_model_scores
from tallydiff.llm.restaurants import ShardPredictions, Scorer, truncate_context_hash
from tallydiff.llm.seating import PitmanYorPrior, TableCountSampler
from tallydiff.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, stages_run, to_tuples

SMALL_SHARDS = SamplingConfig(shard_tokens=2000)
UNKNOWN_WORD = 0x0123456789ABCDEF


def chained_text(seed, n_words=60):
    """Generate Markov chain text with few successors per word and one bigram making up a third."""
    rng, word_id, words = random.Random(seed), 0, []
    while len(words) < n_words:
        word_id = (3 * word_id + rng.randrange(3)) % 199
        words += [f"w{word_id}", *["the"] * (8 * (rng.random() < 0.08))]
    return " ".join(words)


def table_count_distribution(prior, n_customers, n_other_tables, parent_prob):
    """Compute the exact table count distribution by enumerating Chinese restaurant seatings."""
    weights = {(): 1.0}
    for _ in range(n_customers):
        next_weights = Counter()
        for sizes, weight in weights.items():
            next_weights[1, *sizes] += (
                weight * prior.escape_mass(n_other_tables + len(sizes)) * parent_prob
            )
            for index, size in enumerate(sizes):
                next_sizes = sorted([*sizes[:index], size + 1, *sizes[index + 1 :]])
                next_weights[tuple(next_sizes)] += weight * (size - prior.discount)
        weights = next_weights
    mass = np.bincount([len(sizes) for sizes in weights], list(weights.values()))
    return mass / mass.sum()


def draw_on_uniform_grid(sampler, n_customers, n_other_tables, parent_prob, n=4000):
    sampler_args = (
        np.full(n, value) for value in (n_customers, n_other_tables, parent_prob)
    )
    return sampler.draw(*sampler_args, (np.arange(n) + 0.5) / n)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, [(i, chained_text(i)) for i in range(400)])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, SMALL_SHARDS)


@pytest.mark.parametrize(
    "customers, others, parent", [(1, 0, 0.5), (2, 3, 0.1), (12, 40, 0.05)]
)
def test_table_counts_follow_chinese_restaurant_process(customers, others, parent):
    prior = PitmanYorPrior(0.75, 2.0)
    draws = draw_on_uniform_grid(TableCountSampler(prior), customers, others, parent)
    actual = np.bincount(draws, minlength=customers + 1) / len(draws)
    expected = table_count_distribution(prior, customers, others, parent)
    np.testing.assert_allclose(actual, expected, atol=1e-3)


@pytest.mark.parametrize("parent", [1e-4, 0.02, 0.9])
def test_approximate_sampling_matches_exact_sampling_at_cutoff(parent):
    sampler = TableCountSampler(PitmanYorPrior(0.8, 1.0))
    exact, approximate = (
        draw_on_uniform_grid(sampler, n_customers, 5000, parent)
        for n_customers in (512, 513)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.02)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.05)
    assert 1 <= draw_on_uniform_grid(sampler, 10**12, 5000, parent, n=3).min()


def test_probabilities_sum_to_one_per_context_across_shards(model):
    assert model.sharding.n_shards > 8 and model.sharding.spans.max() > 4
    shards = {
        shard_id: ShardPredictions(*unpack(data))
        for shard_id, data, _ in to_tuples(model.shards)
    }
    backoff = {
        w: b
        for shard in shards.values()
        for w, b in zip(shard.words.tolist(), shard.backoff)
    }
    assert len(backoff) == model.n_words
    backoff[UNKNOWN_WORD] = 1.0
    vocabulary = np.array(list(backoff), np.uint64)
    weights = np.array(list(backoff.values()))

    words, contexts = (grid.ravel() for grid in np.meshgrid(vocabulary, vocabulary))
    shard_ids = model.sharding.shard_of(words, contexts)
    factors = np.zeros(len(words))
    for shard_id, shard in shards.items():
        mask = shard_ids == shard_id
        factors[mask] = Scorer(shard).look_up(
            words[mask], truncate_context_hash(contexts[mask])
        )[1]
    probabilities = factors.reshape(len(weights), -1) / weights * weights[:, None]
    assert probabilities.min() > 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, rtol=1e-6)


def test_held_out_score_beats_unigram_and_shuffled_baselines(spark, model):
    text = chained_text(-1, 3000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), len(text.split())))
    scored_df = score_documents(
        make_documents_df(spark, [(1, text), (2, shuffled_text)]), model
    )
    original, shuffled = scored_df.orderBy("doc_id").collect()
    assert original.score > 0.4 * original.unigram_score
    assert original.perplexity < 4 < 30 < shuffled.perplexity
    assert original.unigram_score == pytest.approx(shuffled.unigram_score)


def test_scores_are_independent_of_partitioning(spark, corpus, model):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        refitted_model = fit_language_model(corpus.repartition(5), SMALL_SHARDS)
    assert_same_rows(
        score_documents(corpus, refitted_model),
        to_tuples(score_documents(corpus, model)),
    )


def test_training_updates_shards_without_shuffling_them(spark, corpus):
    with stages_run(spark) as stages:
        n_shards = fit_language_model(corpus, SMALL_SHARDS).sharding.n_shards
    _, *exchange_stages = (stage for stage in stages if stage.outputRecords())
    assert [stage.inputRecords() for stage in exchange_stages] == [n_shards] * 4
    assert not spark.sql("SHOW TABLES LIKE 'tallydiff_*'").count()


def test_scoring_reads_shards_without_shuffling_them(spark, corpus, model):
    scored_df = score_documents(corpus, model)
    with stages_run(spark) as stages:
        scored_df.toArrow()
    n_colocated_reads = sum(
        stage.inputRecords() for stage in stages if stage.shuffleReadRecords()
    )
    assert n_colocated_reads == model.sharding.n_shards


def test_shards_are_evenly_distributed_across_tasks(model):
    shards_per_file = Counter(to_tuples(model.shards.selectExpr("input_file_name()")))
    assert (
        len(shards_per_file) == 4
        and max(shards_per_file.values()) - min(shards_per_file.values()) <= 1
    )


@pytest.mark.parametrize(
    "setting",
    ["sources.bucketing.enabled", "unionOutputPartitioning", "adaptive.enabled"],
)
def test_scores_are_independent_of_query_plan(spark, corpus, model, setting):
    expected = to_tuples(score_documents(corpus, model))
    single_row_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    with session_settings(
        spark, {f"spark.sql.{setting}": "false", **single_row_batch_conf}
    ):
        assert_same_rows(score_documents(corpus, model), expected)


def test_null_and_empty_texts_score_equally_and_training_counts_duplicates(spark):
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "a")]
    )
    fitted_model = fit_language_model(docs_df)
    null_row, empty_row, duplicate_row = (
        score_documents(docs_df, fitted_model).orderBy("doc_id").collect()
    )
    assert (fitted_model.n_tokens, null_row.n_tokens, duplicate_row.n_tokens) == (
        10,
        1,
        6,
    )
    assert null_row[1:] == empty_row[1:]
    assert not to_tuples(score_documents(make_documents_df(spark, []), fitted_model))


def test_scoring_aggregates_duplicate_ids_and_drops_null_ids(spark, model):
    rows = [(1, "w1 w3"), (2, "w1 w3"), (2, "w1 w3"), (None, "w1")]
    single_row, duplicate_row = (
        score_documents(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert duplicate_row[1:5] == pytest.approx([2 * value for value in single_row[1:5]])


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 7 == 2


@pytest.mark.parametrize("ids", [range(-20, 60), list(filter(is_held_out, range(60)))])
def test_counts_and_unigram_scores_match_brute_force(spark, tmp_path, ids):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "The THE the",
        chained_text(0, 50_000),
        *map(chained_text, range(60)),
    ]
    rows = list(zip(ids, texts))
    tokens_by_doc = {i: [*split_words(ascii_lower(text)), None] for i, text in rows}
    counts = Counter(
        token for i in tokens_by_doc if not is_held_out(i) for token in tokens_by_doc[i]
    )
    total = counts.total()
    expected = [
        (
            i,
            is_held_out(i),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for i, tokens in tokens_by_doc.items()
    ]
    result = language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).toArrow()
    assert_same_rows(result.select(range(6)), expected)
    assert all(-math.inf < score <= 0 for score in result["score"].to_pylist())


def test_partition_by_shard_preserves_row_order():
    shard_ids = np.array([70_000, 2, 70_000])
    values = np.array([1.5, 2.5, 3.5], np.float32)
    partitions = partition_by_shard(shard_ids, values, np.arange(3)).to_pylist()
    unpacked = {
        p["shard"]: [column.tolist() for column in unpack(p["data"])]
        for p in partitions
    }
    assert unpacked == {2: [[2.5], [1]], 70_000: [[1.5, 3.5], [0, 2]]}
