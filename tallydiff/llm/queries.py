"""Predefined corpus queries, each applying one operator to an entire standard table.

Every query is a function of ``(spark, tables_dir)`` that returns a DataFrame. A constant named
after a query and ending in ``_SQL`` holds the equivalent DuckDB SQL, used as a reference in tests.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.llm.bpe import Vocabulary, encode_documents
from tallydiff.llm.embedding_duplicates import find_embedding_components
from tallydiff.llm.language_model import fit_language_model, score_documents
from tallydiff.llm.license_rules import FAMILY_RULES
from tallydiff.llm.license_scan import scan_licenses
from tallydiff.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
    with_targets,
)
from tallydiff.llm.near_duplicates import cluster_near_duplicates
from tallydiff.llm.quality_grades import (
    GradeModel,
    fit_grade_model,
    grade_documents,
    ratings_from_labels,
)
from tallydiff.llm.quality_rules import fit_quality_model, evaluate_quality
from tallydiff.llm.secret_scan import PATTERN_KINDS, compute_fdr_cutoffs, scan_secrets
from tallydiff.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from tallydiff.plans.sizing import ensure_parallelism

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers, by default from ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(os.path.join(vocab_dir, "word_bpe_49k.json"))


def fit_default_grade_model(spark: SparkSession, tables_dir: str) -> GradeModel:
    """Fit the ordinal toxic/junk/clean classifier on the labelled documents."""
    ratings = ratings_from_labels(read_corpus_table(spark, tables_dir, "labels"))
    return fit_grade_model(read_corpus_table(spark, tables_dir, "documents"), ratings)


def compute_default_targets(sizes: DataFrame) -> DataFrame:
    """Allocate 150% of the word count to sources by cyclic 3:1:2 weights, capped at two passes."""
    return compute_source_targets(
        sizes, assign_cyclic_weights(sizes, (3, 1, 2)), budget=1.5, max_passes=2
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's heuristic checks, calibrated quality probability and keep flag."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, tables_dir, "labels"))
    return evaluate_quality(_read_texts(spark, tables_dir), model)


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and keep flag."""
    return grade_documents(
        _read_texts(spark, tables_dir), fit_default_grade_model(spark, tables_dir)
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in the mix."""
    sizes = compute_document_sizes(
        ensure_parallelism(read_corpus_table(spark, tables_dir, "documents"))
    )
    targets = compute_default_targets(sizes)
    mix_counts = (
        plan_mix(sizes, targets).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    )
    return (
        with_targets(sizes, targets)
        .join(mix_counts, "doc_id", "left")
        .fillna({"taken": 0})
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    return find_embedding_components(
        read_corpus_table(spark, tables_dir, "embeddings"), threshold=0.9
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    texts = _read_texts(spark, tables_dir)
    model = fit_language_model(texts.where(~is_held_out))
    return score_documents(texts, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return cluster_near_duplicates(_read_texts(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's longest matching URL rule and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, tables_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules (domain, prefix, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    texts = _read_texts(spark, tables_dir)
    return encode_documents(
        texts, load_default_vocabulary(), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license family match positions, labels and highest confidence."""

    def is_family(detection: Column) -> Column:
        return detection["rule"] < len(FAMILY_RULES)

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    family_matches = F.filter("detections", is_family)
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    reported = F.concat(family_matches, unsuppressed)
    return scan_licenses(_read_texts(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).cast("long").alias("first_word"),
        F.array_max(family_matches["start"]).cast("long").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(reported).alias("labels"),
        (F.coalesce(F.array_max(reported["priority"]), F.lit(0)) / 100).alias("score"),
        format_labels(unsuppressed).alias("resolved_labels"),
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of pattern-based spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    texts = _read_texts(spark, tables_dir)
    return scan_secrets(texts, compute_fdr_cutoffs(texts)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def _read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
