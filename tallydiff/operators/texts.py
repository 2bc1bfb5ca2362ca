"""Per-text statistics, where a text is the set of lines sharing a ``text_id``.

Lines are aggregated to one row per word rather than concatenated, so even a very long text is
distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.text import has_non_ascii, has_word, words
from tallydiff.operators.counting import count_words, explode_words
from tallydiff.plans.groups import top_per_group, with_group_totals
from tallydiff.plans.sizing import partition_count_for_size
from tallydiff.plans.workspace import materialize

# In memory, the distinct words take about 20 times the on-disk size of the lines.
_PROFILED_BYTES_PER_TASK = 8 << 20
_LINES_PER_CHUNK = 4096


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with the count, first and last line and ``n_texts`` per word and text.

    Each partition is sorted by word, so lookups on the written index read few row groups.
    """
    postings = (
        explode_words(lines, "text_id", "line_no")
        .groupBy("word", "text_id")
        .agg(
            F.count("*").alias("n"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    index = with_group_totals(
        materialize(postings, "postings"), "word", n_texts=F.count("*")
    )
    return index.sortWithinPartitions("word")


def extract_keywords(lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words of each text by TF-IDF ``score``.

    Scores are compared at nine decimal places so that floating-point error does not affect the
    ranking. Ties are broken by word.
    """
    counts = materialize(count_words(lines, "text_id"), "text-words")
    total_texts = counts.agg(F.count_distinct("text_id")).scalar()
    scored = with_group_totals(counts, "word", n_texts=F.count("*")).withColumn(
        "score", F.col("n") * F.log(total_texts / F.col("n_texts"))
    )
    order_by = [F.rint(F.col("score") * 1e9).desc(), "word"]
    return top_per_group(scored, ["text_id"], order_by, k).select(
        "text_id", "place", "word", "n", "score"
    )


def profile_texts(lines: DataFrame) -> DataFrame:
    """Profile each text's size and its duplicate, null, empty, wordless and non-ASCII lines.

    Each task holds its distinct words and line numbers in memory. Large inputs are therefore
    aggregated per chunk of lines and then across chunks, with a partition count based on input size.
    """
    line = F.col("line")
    line_checks = {
        "n_null": line.isNull(),
        "n_empty": line == "",
        "n_wordless": (line != "") & ~has_word(line),
        "n_non_ascii": has_non_ascii(line),
    }
    num_partitions = partition_count_for_size(lines, _PROFILED_BYTES_PER_TASK)
    chunk = (
        {"stretch": F.floor(F.col("line_no") / _LINES_PER_CHUNK)}
        if num_partitions > 1
        else {}
    )
    if chunk:
        lines = lines.withColumns(chunk).repartition(num_partitions, "text_id", *chunk)

    # A null word is a sentinel for the line itself, so one scan yields both line and word rows.
    line_and_words = F.concat(F.array(F.lit(None)), F.coalesce(words(line), F.array()))
    line_metrics = lines.withColumns({"chars": F.length(line), **line_checks})
    exploded = line_metrics.withColumn("word", F.explode(line_and_words))
    is_line = F.isnull("word")
    exploded = exploded.withColumn("line_no", F.when(is_line, F.col("line_no")))
    keys = ["text_id", "word", "line_no"]
    counts = exploded.groupBy(*keys, *chunk).agg(
        F.count("*").alias("n"),
        F.max(F.when(is_line, F.col("chars"))).alias("chars"),
        *(F.count_if(is_line & F.col(name)).alias(name) for name in line_checks),
    )
    if chunk:
        sums = (F.sum(name).alias(name) for name in ("n", *line_checks))
        across_chunks = counts.repartition(num_partitions, *keys).groupBy(*keys)
        counts = across_chunks.agg(F.max("chars").alias("chars"), *sums)

    n_rows = F.sum(F.when(is_line, F.col("n")))
    return counts.groupBy("text_id").agg(
        n_rows.alias("n_rows"),
        (n_rows - F.count_if(is_line)).alias("n_repeats"),
        *(F.sum(name).alias(name) for name in line_checks),
        (F.sum("n") - n_rows).alias("n_words"),
        F.count("word").alias("n_distinct"),
        F.max("chars").cast("bigint").alias("max_chars"),
    )
