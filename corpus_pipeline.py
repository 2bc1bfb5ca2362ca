"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard
tables. It processes the full output of the previous stage. All stages but the last return the
``documents`` schema and drop any other columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.llm.bpe import encode_documents
from tallydiff.llm.mixing import compute_document_sizes, build_mixed_documents, plan_mix
from tallydiff.llm.near_duplicates import drop_near_duplicates
from tallydiff.llm.quality_grades import select_by_grade
from tallydiff.llm.queries import (
    read_corpus_table,
    fit_default_grade_model,
    compute_default_targets,
    load_default_vocabulary,
)
from tallydiff.llm.secret_scan import compute_fdr_cutoffs, redacted
from tallydiff.plans.sizing import ensure_parallelism
from tallydiff.plans.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that the ordinal classifier grades as junk or toxic, and rows with no words.

    The classifier is trained on the labelled documents in ``sf_dir``. If there are none, all rows
    are kept. Duplicate rows and rows with null ids are scored like any other row.
    """
    model = fit_default_grade_model(spark, sf_dir)
    return select_by_grade(ensure_parallelism(docs.select(*DOCUMENT_COLUMNS)), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, dropping rows with null ids.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(ensure_parallelism(docs.select(*DOCUMENT_COLUMNS)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null text stays null."""
    docs = ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        docs.withColumn("text", redacted(F.col("text"), compute_fdr_cutoffs(docs)))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count.

    A document sampled twice appears twice with the same id. A null source is treated like any
    other source. Rows with a null id or no words are dropped, and rows are deduplicated by id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    sizes = compute_document_sizes(ensure_parallelism(docs))
    return _recompute_n_chars(
        build_mixed_documents(docs, plan_mix(sizes, compute_default_targets(sizes)))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and token ``ids`` for each row. Null text has no tokens."""
    return encode_documents(
        ensure_parallelism(docs.select("doc_id", "text")), load_default_vocabulary()
    )


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
