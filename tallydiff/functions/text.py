"""Expressions for splitting text into lines, words and tokens, and for formatting counts.

A *word* is a maximal run of ASCII letters, digits and underscores, with case preserved. A line's
*tokens* come from splitting it on runs of any other characters and dropping trailing empty strings.
They are its words, preceded by one empty token if the line is empty or starts with a separator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"\w+"
TOKEN_PATTERN = r"\w+|\A(?=\W++\w|\z)"
LINE_END_PATTERN = r"\r\n|\r|\n"
COUNT_SEPARATOR = ": "


def words(line: Column | str) -> Column:
    """Extract the words of a line, in order."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def tokens(line: Column | str) -> Column:
    """Tokenize a line: ``" a b!"`` yields ``["", "a", "b"]`` and ``"!!"`` yields no tokens."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line endings, keeping any trailing empty string."""
    return F.split(text, LINE_END_PATTERN)


def has_word(line: Column | str) -> Column:
    """Return whether a line contains at least one word."""
    return F.regexp_like(line, F.lit(WORD_PATTERN))


def has_non_ascii(text: Column | str) -> Column:
    """Return whether ``text`` contains a character above U+007F."""
    return F.octet_length(text) > F.length(text)


def format_count_line(word: Column | str, count: Column | str) -> Column:
    """Format a word and its count as ``word: count``."""
    return F.concat(word, F.lit(COUNT_SEPARATOR), count)


def parse_count_line(line: Column | str) -> list[Column]:
    """Parse a ``word: count`` line into ``word`` and ``n`` columns."""
    return [
        F.substring_index(line, COUNT_SEPARATOR, 1).alias("word"),
        F.substring_index(line, COUNT_SEPARATOR, -1).cast("bigint").alias("n"),
    ]
