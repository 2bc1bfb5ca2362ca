"""Latent Dirichlet allocation (LDA) on word counts, fitted by expectation maximisation (EM).

The model is a table of per-topic weights for each word and each text. The counts are partitioned
into blocks by text once and never reshuffled. Each iteration sends every block the weights for its
words and texts, then aggregates the blocks' partial sums. Every iteration therefore uses the full
dataset, only the model is shuffled, and the vocabulary need not fit on a single machine.
"""

import math
from contextlib import ExitStack
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.operators.counting import count_words
from tallydiff.plans.blocks import Blocks, kept_in_place
from tallydiff.plans.groups import top_per_group
from tallydiff.plans.joins import find_hot_keys, skew_join, with_salt_bucket
from tallydiff.plans.workspace import IterationCheckpointer, materialize
from tallydiff.session import session_settings

# Dirichlet priors: the pseudocount added to every word's and every text's weight in each topic.
_WORD_PRIOR = 1.0
_TEXT_PRIOR = 0.1
_SEED_TEXTS_PER_TOPIC = 16
_SKETCH_BUCKETS = 1024
# These control partitioning only; they never exclude a count from training.
_COMMON_WORD_MIN_TEXTS = 64
_MAX_COMMON_WORDS = 1 << 17
_COMMON_COUNTS_PER_BLOCK = 12 << 20
_RARE_COUNTS_PER_BLOCK = 6 << 20
# Hash join each block's weights. Above this size Spark uses a sort-merge join, which can spill.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "256m"}


def compute_topic_mixtures(
    lines: DataFrame,
    topics: int = 10,
    leading_words: int = 8,
    steps: int = 12,
    seed: int = 42,
) -> DataFrame:
    """Return the ``weight`` and ``leading_words`` of each ``topic`` for every text with a word.

    Each text's weights sum to 1.
    """
    counts = materialize(count_words(lines, "text_id"), "text-words")
    with session_settings(lines.sparkSession, _HASH_JOIN_CONF):
        state, vocabulary = _fit_topic_model(counts, topics, steps, seed)

    term_probs = _compute_term_probabilities(state, topics).drop("blocks")
    word_probs = skew_join(
        vocabulary.select("word", "term"), term_probs, ["term"], "left"
    )
    labels = _build_topic_labels(word_probs, topics, leading_words)
    return (
        _compute_text_mixtures(state, topics)
        .select("text_id", F.posexplode("mix").alias("topic", "weight"))
        .withColumn("leading_words", F.get(F.lit(labels), "topic"))
    )


def _fit_topic_model(
    counts: DataFrame, topics: int, steps: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run EM and return the final term and text weights and the :func:`_build_vocabulary` table."""
    blocks, partitioned_counts = _partition_into_blocks(counts)
    checkpointer = IterationCheckpointer("topics")
    affinities = [
        F.col("in_topic")[topic] * F.col("mix")[topic] for topic in range(topics)
    ]
    with ExitStack() as stack:
        with kept_in_place(partitioned_counts):
            vocabulary = _build_vocabulary(partitioned_counts)
            words = blocks.look_up(partitioned_counts, vocabulary, ["word"])
            words = words.withColumn("mass", F.col("n") * F.col("rarity"))
            term_masses = stack.enter_context(
                kept_in_place(_compute_term_masses(words))
            )
            state = checkpointer.store(
                _initialize_topics(words, term_masses, topics, seed)
            )
        for _ in range(steps):
            joined = blocks.look_up(
                term_masses, _compute_term_probabilities(state, topics), ["term"]
            )
            joined = blocks.look_up(
                joined, _compute_text_mixtures(state, topics), ["text_id"]
            )
            state = checkpointer.store(_allocate_topic_mass(joined, affinities))
    return state, vocabulary


def _partition_into_blocks(counts: DataFrame) -> tuple[Blocks, DataFrame]:
    """Partition the counts by text into bounded blocks, salting very long texts by word.

    A word's weights are replicated to every block that uses it. Rare words make up most of the
    vocabulary but few of the counts, so they go to a few dedicated blocks to limit replication.
    """
    hashed = counts.withColumn("word_hash", F.xxhash64("word"))
    common_words = (
        hashed.groupBy("word_hash")
        .count()
        .where(F.col("count") >= _COMMON_WORD_MIN_TEXTS)
    )
    common_words = common_words.orderBy(F.desc("count"), "word_hash").limit(
        _MAX_COMMON_WORDS
    )
    common_words = materialize(common_words, "common-words")
    (num_common,) = common_words.agg(F.zeroifnull(F.sum("count"))).first()
    num_rare = counts.count() - num_common

    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    rare_parallelism = round(parallelism * num_rare / max(num_rare + num_common, 1))
    num_rare_blocks = max(
        1, rare_parallelism, math.ceil(num_rare / _RARE_COUNTS_PER_BLOCK)
    )
    num_common_blocks = max(
        1,
        parallelism - num_rare_blocks,
        math.ceil(num_common / _COMMON_COUNTS_PER_BLOCK),
    )
    blocks = Blocks(num_rare_blocks + num_common_blocks)

    hot_texts = find_hot_keys(counts, ["text_id"])
    salted = with_salt_bucket(
        hashed, ["text_id"], hot_texts, "piece", F.col("word_hash")
    )
    joined = salted.join(F.broadcast(common_words), "word_hash", "left")
    text_hash = F.xxhash64("text_id", "piece")
    is_rare = F.isnull("count")
    block_id = F.when(is_rare, F.pmod(text_hash, num_rare_blocks)).otherwise(
        num_rare_blocks + F.pmod(text_hash, num_common_blocks)
    )
    return blocks, blocks.place(joined, block_id).select("block", *counts.columns)


def _build_vocabulary(partitioned_counts: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``word_id``, ``term``, ``rarity`` and the ``blocks`` using it.

    ``rarity`` is the inverse document frequency, which stops common words from dominating. Words
    that occur only in the same text, with the same count, have equal weights in every iteration.
    They are fitted as one term of ``n_words`` words, identified by their lowest ``word_id``. Every
    other word is its own term.
    """
    (num_texts,) = partitioned_counts.agg(F.count_distinct("text_id")).first()
    min_aggs = [F.min(name).alias(name) for name in ("text_id", "n")]
    words = (
        partitioned_counts.groupBy("block", "word")
        .agg(F.count("*").alias("n_texts"), *min_aggs)
        .repartition("word")
        .groupBy("word")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.collect_list("block").alias("blocks"),
            *min_aggs,
        )
        .withColumn("word_id", F.monotonically_increasing_id())
    )
    # Materialize the IDs before using them, since a retried task may assign different ones.
    indexed_words = materialize(words, "numbered-words")
    shared_word_id = F.when(F.col("n_texts") > 1, F.col("word_id"))
    term_window = Window.partitionBy(shared_word_id, "text_id", "n", "blocks")
    vocabulary = indexed_words.select(
        "word",
        "word_id",
        "blocks",
        F.log((num_texts + 1) / F.col("n_texts")).alias("rarity"),
        F.min("word_id").over(term_window).alias("term"),
        F.count("*").over(term_window).alias("n_words"),
    )
    return materialize(vocabulary, "vocabulary")


def _compute_term_masses(words: DataFrame) -> DataFrame:
    """Return the TF-IDF ``mass`` per text and term, totalled over the term's words."""
    mass = F.col("mass") * F.col("n_words")
    representatives = words.where(F.col("word_id").eqNullSafe(F.col("term")))
    return representatives.select(
        "block", "text_id", "term", "n_words", mass.alias("mass")
    )


def _initialize_topics(
    words: DataFrame, term_masses: DataFrame, topics: int, seed: int
) -> DataFrame:
    """Seed each topic from a separate cluster of similar sampled texts.

    Random initialisation would often merge two subjects into one topic.
    """
    sampling_key = (1 + F.pmod(F.xxhash64(F.lit(seed), "text_id"), 1 << 30)) / F.col(
        "size"
    )
    text_sizes = term_masses.groupBy("text_id").agg(F.sum("mass").alias("size"))
    seed_texts = text_sizes.orderBy(sampling_key, "text_id").limit(
        _SEED_TEXTS_PER_TOPIC * topics
    )
    signed_mass = F.col("mass") * F.signum(F.xxhash64("word"))
    sketch_entries = (
        words.join(F.broadcast(seed_texts), "text_id", "left_semi")
        .groupBy("text_id", F.pmod(F.hash("word"), _SKETCH_BUCKETS))
        .agg(F.sum(signed_mass))
    )
    text_ids, buckets, masses = (
        column.to_numpy() for column in sketch_entries.toArrow().columns
    )
    seed_ids, row_indices = np.unique(text_ids, return_inverse=True)
    sketches = np.zeros((max(len(seed_ids), 1), _SKETCH_BUCKETS))
    sketches[row_indices, buckets] = masses
    cluster_ids = _cluster_farthest_first(sketches, topics)[: len(seed_ids)]

    seed_conditions = [
        F.col("text_id").isin(seed_ids[cluster_ids == topic].tolist())
        for topic in range(topics)
    ]
    mass = F.when(F.col("text_id").isin(seed_ids.tolist()), F.col("mass")).otherwise(
        0.0
    )
    affinities = [F.when(is_seed, 1.0).otherwise(0.01) for is_seed in seed_conditions]
    return _allocate_topic_mass(term_masses.withColumn("mass", mass), affinities)


def _cluster_farthest_first(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
    )
    similarities = unit_vectors @ unit_vectors.T
    centres = [0]
    while len(centres) < num_clusters:
        centres.append(similarities[centres].max(axis=0).argmin())
    return similarities[centres].argmax(axis=0)


def _allocate_topic_mass(term_masses: DataFrame, affinities: list[Column]) -> DataFrame:
    """Split each mass across topics in proportion to its affinities, then sum by term and by text.

    Each row lists the ``blocks`` that contributed to it, which need it in the next iteration.
    """
    topic_cols = _topic_columns(len(affinities))
    weighted = term_masses.withColumns(dict(zip(topic_cols, affinities)))
    scaled = weighted.withColumn(
        "scale", F.col("mass") / reduce(add, map(F.col, topic_cols))
    )
    is_term_row = F.col("for_term")
    keys = {
        "term": F.when(is_term_row, F.col("term")),
        "n_words": F.when(is_term_row, F.col("n_words")),
        "text_id": F.when(~is_term_row, F.col("text_id")),
    }
    return (
        scaled.withColumn("for_term", F.explode(F.lit([True, False])))
        .withColumns(keys)
        .groupBy("block", *keys)
        .agg(*(F.expr(f"sum({name} * scale)").alias(name) for name in topic_cols))
        .repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.collect_list("block").alias("blocks"),
            *(F.sum(name).alias(name) for name in topic_cols),
        )
    )


def _compute_term_probabilities(state: DataFrame, topics: int) -> DataFrame:
    """Return each ``term``, its ``blocks`` and ``in_topic``, its per-word probability by topic."""
    num_words = F.col("n_words")
    weights = [F.col(name) / num_words + _WORD_PRIOR for name in _topic_columns(topics)]
    terms = state.where(F.isnotnull("term"))
    totals = terms.agg(
        F.array(*(F.sum(weight * num_words) for weight in weights))
    ).scalar()
    probs = (weight / F.col("totals")[topic] for topic, weight in enumerate(weights))
    probs_array = F.array(*probs).alias("in_topic")
    return terms.withColumn("totals", totals).select("term", "blocks", probs_array)


def _compute_text_mixtures(state: DataFrame, topics: int) -> DataFrame:
    """Return each ``text_id``, its ``blocks`` and its topic distribution ``mix``."""
    weights = [F.col(name) + _TEXT_PRIOR for name in _topic_columns(topics)]
    mixture = F.array(*(weight / F.col("total") for weight in weights))
    return (
        state.where(F.isnull("term"))
        .withColumn("total", reduce(add, weights))
        .select("text_id", "blocks", mixture.alias("mix"))
    )


def _topic_columns(topics: int) -> list[str]:
    return [f"topic_{topic}" for topic in range(topics)]


def _build_topic_labels(
    word_probs: DataFrame, topics: int, num_words: int
) -> list[str]:
    """Label each topic with its top words, ranked by probability times log lift over the mean."""
    mean = F.aggregate("in_topic", F.lit(0.0), lambda acc, x: acc + x) / topics
    exploded = word_probs.select(
        "word", mean.alias("mean"), F.posexplode("in_topic").alias("topic", "p")
    )
    relevance = F.col("p") * F.log(F.col("p") / F.col("mean"))
    top_words = top_per_group(
        exploded, ["topic"], [relevance.desc(), "word"], num_words
    )
    ranked = sorted(top_words.select("place", "topic", "word").collect())
    return [
        " ".join(row.word for row in ranked if row.topic == topic)
        for topic in range(topics)
    ]
