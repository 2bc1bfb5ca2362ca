"""The pipeline on a corpus with planted cases, and all queries on empty tables.

The credential is made up for the tests.
"""

import re
from collections import Counter
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tallydiff.llm import queries
from tallydiff.llm.__main__ import main
from tallydiff.plans.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    apply_random_edits,
    make_labelled_text,
    random_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, read_stored_rows, to_tuples

STAGES = dict(corpus_pipeline.STAGES)
LABELLED_DOCS = {number: make_labelled_text(number) for number in range(800)}
CLEAN_DOC_IDS = {
    number for number, (_, good, toxic) in LABELLED_DOCS.items() if good and not toxic
}
INJECTED_DOCS = {
    900: LABELLED_DOCS[3][0],
    901: random_text(901, 300),
    902: apply_random_edits(random_text(901, 300), 1, 2),
    903: f"{random_text(903, 60)} password=made-up-value {random_text(904, 60)}",
}
JVM_ONLY_QUERIES = [queries.source_mix, queries.license_report, queries.secret_report]
PYTHON_QUERIES = [
    queries.quality_rules,
    queries.quality_grades,
    queries.embedding_duplicates,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        number: text for number, (text, _, _) in LABELLED_DOCS.items()
    } | INJECTED_DOCS
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (i, text, "en", "aabc"[i // 8 % 4], len(text)) for i, text in texts.items()
        ],
        labels=[(number, *LABELLED_DOCS[number][1:]) for number in range(600)],
    )


def test_every_stage_acts_on_what_its_predecessor_kept(spark, corpus_dir):
    stored = {}

    def keep(rows, name):
        stored[name] = materialize(rows, name)
        return stored[name]

    with patch.object(corpus_pipeline, "materialize", keep):
        encoded = corpus_pipeline.run(spark, corpus_dir)
    graded, distinct, scanned, mixed = (
        to_tuples(stored[name]) for name in list(STAGES)[:4]
    )

    assert {row[0] for row in graded} == CLEAN_DOC_IDS | set(INJECTED_DOCS)
    assert set(distinct) == {row for row in graded if row[0] not in (900, 902)}
    [(doc_id, text, _, _, n_chars)] = set(scanned) - set(distinct)
    assert len(scanned) == len(distinct) and (doc_id, n_chars) == (903, len(text))
    assert text == INJECTED_DOCS[903].replace("password=made-up-value", "[REDACTED]")

    before, after = (
        Counter(row[3] for row in rows for _ in split_words(row[1]))
        for rows in (scanned, mixed)
    )
    assert after.total() == pytest.approx(1.5 * before.total(), abs=2)
    assert after["a"] == pytest.approx(3 * after["b"], abs=3)
    assert_same_rows(
        encoded.where("n_tokens > 0").select("doc_id"), [row[:1] for row in mixed]
    )


def test_a_query_runs_from_the_command_line(spark, corpus_dir, tmp_path):
    main(["secret_report", corpus_dir, f"{tmp_path}/out"])
    found = spark.read.parquet(f"{tmp_path}/out").where("spans <> ''")
    assert_same_rows(found.select("doc_id", "n_assign"), [(903, 1)])


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_takes_odd_rows(spark, corpus_dir, name):
    clean = (50, random_text(1, 30_000), None, None, None)
    rows = [
        *((i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
        clean,
        clean,
        (None,),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMAS["documents"]))
    result = STAGES[name](spark, docs, corpus_dir)
    ids = Counter(row[0] for row in to_tuples(result))
    if name != "bpe_encode":
        assert result.dtypes == docs.dtypes[:5]
    assert ids[50] == (1 if name == "near_dedup" else 2)
    assert ids[None] == (name in ("secret_scan", "bpe_encode"))


@pytest.mark.parametrize(
    "query", JVM_ONLY_QUERIES + PYTHON_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_and_the_kinds_of_plan_that_are_used(spark, tmp_path, query):
    plans = []
    create_writer = DataFrameWriter.__init__

    def noting_writer(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        create_writer(writer, df)

    with patch.object(DataFrameWriter, "__init__", noting_writer):
        assert materialize(query(spark, write_corpus(tmp_path)), "result").isEmpty()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert bool(re.search("Python|Arrow|Pandas", "".join(plans))) == (
        query in PYTHON_QUERIES
    )


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.embedding_duplicates])
def test_query_agrees_with_its_sql(spark, sample_dir, tmp_path, query):
    vectors = np.random.default_rng(0).normal(size=(80, 4)).tolist()
    vectors += [vectors[0], None, [0.0] * 4, [1.0, None, 1.0, 1.0], [np.inf] * 4, [1.0]]
    pages = [
        *read_stored_rows(sample_dir, "pages"),
        (-1, None),
        (-2, "HTTP://Example.ORG/es/"),
    ]
    folder = write_corpus(tmp_path, embeddings=enumerate(vectors), pages=pages)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(queries, f"{query.__name__.upper()}_SQL")
        ).fetchall()
    assert_same_rows(query(spark, folder), expected)
