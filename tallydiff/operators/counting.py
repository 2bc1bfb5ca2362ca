"""Exact counts of tokens, words and bigrams.

All counts use map-side partial aggregation, so even a word that makes up a third of the text costs
only one shuffled row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions import text
from tallydiff.functions.columns import named, with_column_evaluated_once
from tallydiff.functions.unicode import folded_words
from tallydiff.operators.custom import map_column
from tallydiff.plans.groups import with_group_totals
from tallydiff.plans.workspace import materialize

# Segments that can be normalised independently. Of the ASCII separators, only "<", "=" and ">"
# compose with a following combining mark.
_NORMALISABLE_SEGMENT_PATTERN = r"[\w<=>\x{80}-\x{10FFFF}]+"


def explode_tokens(
    lines: DataFrame, keep: Sequence[str] = (), column: str = "line"
) -> DataFrame:
    """Return one row per ``token``, with the ``keep`` columns and zero-based ``pos`` in its line."""
    return lines.select(
        *keep, F.posexplode(text.tokens(named(column))).alias("pos", "token")
    )


def explode_words(lines: DataFrame, *keep: str) -> DataFrame:
    """Return one row per word occurrence in ``line``, with the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(text.words("line")).alias("word"))


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value of a column with its row count ``n``."""
    value = named(column)
    return df.where(value.isNotNull()).groupBy(value).agg(F.count("*").alias("n"))


def count_tokens(
    lines: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count tokens, including empty ones, per ``by`` group, returning ``word`` and ``n``."""
    tokens = lines.select(*by, F.explode(text.tokens(named(column))).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("n"))


def count_document_tokens(
    documents: DataFrame, column: str = "text", by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`count_tokens` to multiline documents, tokenising each line separately."""
    lines = documents.select(
        *by, F.explode(text.split_lines(named(column))).alias("line")
    )
    return count_tokens(lines, by=by)


def count_words(lines: DataFrame, *by: str) -> DataFrame:
    """Count the words in ``line`` per ``by`` group, returning ``word`` and ``n``."""
    return explode_words(lines, *by).groupBy(*by, "word").agg(F.count("*").alias("n"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Format each ``word`` and its count ``n`` as a single ``line``."""
    return counts.select(text.format_count_line("word", "n").alias("line"))


def count_unicode_words(lines: DataFrame) -> DataFrame:
    """Return ``word`` and ``n`` for any script, after case folding and Unicode normalisation.

    Normalisation needs Python, so the text is first split on ASCII separators and counted on the
    JVM. Python then processes each distinct non-ASCII segment once, rather than every line.
    """
    segments = F.regexp_extract_all("line", F.lit(_NORMALISABLE_SEGMENT_PATTERN), 0)
    counts = count_values(lines.select(F.explode(segments).alias("stretch")), "stretch")
    segment = F.col("stretch")
    non_ascii = F.when(text.has_non_ascii(segment), segment)
    normalised_words = F.coalesce(
        map_column(non_ascii, folded_words, "array<string>"),
        text.words(F.lower(segment)),
    )
    return (
        counts.select(F.explode(normalised_words).alias("word"), "n")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def explode_word_pairs(lines: DataFrame) -> DataFrame:
    """Return ``first_word`` and ``second_word`` for every bigram within a line."""
    words = F.col("words")
    return (
        with_column_evaluated_once(lines, "words", text.words("line"))
        .select(words, F.posexplode(words).alias("pos", "second_word"))
        .where(F.col("pos") > 0)
        .select(F.get(words, F.col("pos") - 1).alias("first_word"), "second_word")
    )


def count_word_pairs(lines: DataFrame) -> DataFrame:
    """Return each bigram's count ``n`` and ``share`` of all bigrams with the same first word."""
    pairs = explode_word_pairs(lines).groupBy("first_word", "second_word")
    counts = materialize(pairs.agg(F.count("*").alias("n")), "word-pairs")
    return with_group_totals(counts, "first_word", n_first=F.sum("n")).select(
        "first_word", "second_word", "n", (F.col("n") / F.col("n_first")).alias("share")
    )
