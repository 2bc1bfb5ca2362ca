"""Tests that topic model fitting shuffles model parameters rather than word counts."""

import random

import numpy as np
import pytest

from tallydiff.models.topics import compute_topic_mixtures
from tests.support import assert_same_rows, make_df

LINES_SCHEMA = "text_id bigint, line string"


def count_shuffled_rows(spark, action):
    """Return the total shuffle write records of the stages triggered by ``action``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    action()
    stages = {
        stage
        for job in get_job_ids() - prior_job_ids
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(s).shuffleWriteRecords() for s in stages
    )


@pytest.mark.usefixtures("as_if_large")
def test_iteration_shuffles_far_fewer_rows_than_word_count_table(spark):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(150)]
    lines = make_df(
        spark, [(i, " ".join(rng.sample(words, 100))) for i in range(300)], LINES_SCHEMA
    )
    one_step_rows = count_shuffled_rows(
        spark, lambda: compute_topic_mixtures(lines, topics=2, steps=1)
    )
    two_step_rows = count_shuffled_rows(
        spark, lambda: compute_topic_mixtures(lines, topics=2, steps=2)
    )
    assert 0 < two_step_rows - one_step_rows < 300 * 100 / 10


@pytest.mark.usefixtures("as_if_large")
def test_topic_weights_with_single_document_words_match_per_word_fit(spark):
    texts = ["a a a b c d e f f g g".split(), "a b b h i j j j".split()]
    counts = np.array([[text.count(word) for word in "abcdefghij"] for text in texts])
    tf_idf = counts * np.log(3 / (counts > 0).sum(axis=0))
    topic_scores = np.array([[[1, 0.01]], [[0.01, 1]]])
    for _ in range(3):
        soft_counts = (
            tf_idf[..., None] * topic_scores / topic_scores.sum(axis=2, keepdims=True)
        )
        word_topic = soft_counts.sum(axis=0) + 1
        doc_topic = soft_counts.sum(axis=1) + 0.1
        doc_topic /= doc_topic.sum(axis=1, keepdims=True)
        topic_scores = doc_topic[:, None] * word_topic / word_topic.sum(axis=0)

    lines = make_df(spark, enumerate(map(" ".join, texts)), LINES_SCHEMA)
    max_weights = (
        compute_topic_mixtures(lines, topics=2, steps=2)
        .groupBy("text_id")
        .max("weight")
    )
    assert_same_rows(max_weights, enumerate(doc_topic.max(axis=1).tolist()))
