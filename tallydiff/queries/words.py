"""Queries for text ingestion, tokenization and word counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.text import tokens
from tallydiff.functions.unicode import strip_accents
from tallydiff.jobs.word_count import (
    add_to_counts,
    count_words_in_files,
    get_batch_count_changes,
)
from tallydiff.operators import counting
from tallydiff.operators.custom import map_column
from tallydiff.operators.reshape import flatten_list
from tallydiff.plans.sizing import ensure_parallelism
from tallydiff.plans.workspace import materialize, scratch_path
from tallydiff.queries.sql_parts import token_list
from tallydiff.sources.filesystem import Folder
from tallydiff.sources.stored_files import export_files, stored_path
from tallydiff.sources.tables import read_table
from tallydiff.sources.text_files import TEXT_FILE_NAMES, read_lines, write_lines

_TOKENS = f"(SELECT *, unnest({token_list('line')}) AS word FROM text_lines)"


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every line of the plain and compressed text files with its source file path."""
    folder = _prepare_input_folder(spark, tables_dir)
    lines = read_lines(spark, folder, TEXT_FILE_NAMES)
    return lines.select(
        stored_path(spark, folder, F.col("file_uri")).alias("file_path"), "line"
    )


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens in the text files and write the result as ``word: count`` lines."""
    output = scratch_path(spark, "word-counts")
    return count_words_in_files(
        spark, _prepare_input_folder(spark, tables_dir), output, TEXT_FILE_NAMES
    )


def word_count_rerun(
    spark: SparkSession, tables_dir: str, cutoff_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the word count output after an initial run, a rejected rerun and an overwrite.

    Files modified on or after ``cutoff_date`` are added to the input after the initial run.
    """
    files = read_table(spark, tables_dir, "text_files")
    is_old = F.col("modified_at") < cutoff_date
    folder = scratch_path(spark, "input")
    output = f"{scratch_path(spark, 'recount')}/counts"

    def run_attempt(attempt: int, mode: str) -> DataFrame:
        outcome = "replaced" if Folder(spark, output).exists() else "written"
        try:
            count_words_in_files(
                spark, folder, output, TEXT_FILE_NAMES, mode, allow_no_files=True
            )
        except FileExistsError:
            outcome = "refused"
        lines = spark.read.text(output).select(F.lit(attempt), F.lit(outcome), "value")
        return materialize(lines.toDF("attempt", "outcome", "line"), "attempt")

    export_files(files.where(is_old), f"{folder}/old")
    first_run = run_attempt(1, "refuse")
    export_files(files.where(~is_old), f"{folder}/new")
    return first_run.union(run_attempt(2, "refuse")).union(run_attempt(3, "overwrite"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the exact, case-sensitive count of every token."""
    return counting.count_tokens(_read_text_lines(spark, tables_dir))


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {_TOKENS} GROUP BY word"


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every token with its line number and its position in that line."""
    return counting.explode_tokens(
        _read_text_lines(spark, tables_dir), keep=["text_id", "line_no"]
    )


TOKENIZE_SQL = f"""
SELECT text_id, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
       unnest(tokens) AS token
FROM (SELECT *, {token_list("line")} AS tokens FROM text_lines)
"""


def flatten_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the per-line token arrays of each text into one row per token."""
    tokenized = _read_text_lines(spark, tables_dir).select(
        "text_id", tokens("line").alias("tokens")
    )
    return flatten_list(tokenized, "tokens", "word")


FLATTEN_TOKENS_SQL = f"SELECT text_id, word FROM {_TOKENS}"


def count_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each distinct line."""
    return counting.count_values(read_table(spark, tables_dir, "text_lines"), "line")


COUNT_PER_ELEMENT_SQL = """
SELECT line, count(*) AS n FROM text_lines WHERE line IS NOT NULL GROUP BY line
"""


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format the token counts as ``word: count`` lines."""
    return counting.format_counts(word_count(spark, tables_dir))


FORMAT_COUNTS_SQL = f"SELECT word || ': ' || n AS line FROM ({WORD_COUNT_SQL})"


def text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``word: count`` lines for the ``text_lines`` table as sharded text files."""
    return write_lines(
        format_counts(spark, tables_dir), scratch_path(spark, "count-lines")
    )


TEXT_SINK_SQL = FORMAT_COUNTS_SQL


def word_count_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count document tokens by language."""
    documents = ensure_parallelism(read_table(spark, tables_dir, "documents"))
    return counting.count_document_tokens(documents, by=["lang"])


WORD_COUNT_BY_GROUP_SQL = rf"""
WITH lines AS (
    SELECT lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents
)
SELECT lang, word, count(*) AS n
FROM (SELECT lang, unnest({token_list("line")}) AS word FROM lines)
GROUP BY lang, word
"""


def word_count_merge(
    spark: SparkSession, tables_dir: str, cutoff_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Return stored counts before and after merging text that arrived from ``cutoff_date`` on."""
    lines = _read_text_lines(spark, tables_dir)
    is_new = F.col("arrived_at") >= cutoff_date
    store_path = scratch_path(spark, "count-store")
    add_to_counts(lines.where(~is_new), store_path, "first")
    add_to_counts(lines.where(is_new), store_path, "new")
    return get_batch_count_changes(spark, store_path, "new")


WORD_COUNT_MERGE_SQL = f"""
SELECT word, count(*) FILTER (arrived_at < '2024-03-01') AS n_before,
       count(*) FILTER (arrived_at >= '2024-03-01') AS n_added, count(*) AS n
FROM {_TOKENS} GROUP BY word
"""


def unicode_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words case-insensitively in any script, for text that ASCII tokenization breaks up."""
    return counting.count_unicode_words(_read_text_lines(spark, tables_dir))


def word_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return bigram counts and the probability of the second word given the first."""
    return counting.count_word_pairs(_read_text_lines(spark, tables_dir))


WORD_PAIR_COUNT_SQL = r"""
WITH pairs AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT regexp_extract_all(line, '\w+') AS words FROM text_lines) WHERE len(words) > 1
)
SELECT first_word, second_word, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS share
FROM pairs GROUP BY first_word, second_word
"""


def map_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a Python function to every line, in this case to strip accents."""
    stripped = map_column("line", strip_accents, "string")
    return _read_text_lines(spark, tables_dir).select(
        "text_id", "line_no", stripped.alias("mapped")
    )


def _read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables_dir, "text_lines"))


def _prepare_input_folder(spark: SparkSession, tables_dir: str) -> str:
    folder = scratch_path(spark, "input")
    export_files(read_table(spark, tables_dir, "text_files"), folder)
    return folder
