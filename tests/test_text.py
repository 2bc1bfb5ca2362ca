"""Tests for tokenization, Unicode handling and text file I/O."""

import gzip
import itertools
import unicodedata
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallydiff.functions.text import tokens
from tallydiff.jobs.word_count import count_words_in_files
from tallydiff.operators.counting import count_tokens, count_unicode_words
from tallydiff.queries import words
from tallydiff.sources.stored_files import export_files, stored_path
from tallydiff.sources.tables import read_table
from tallydiff.sources.text_files import read_lines
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_stored_rows, to_tuples


def test_tokens_match_brute_force_for_all_short_lines(spark):
    alphabet = "a_ .\u00e9\U0001f600\n"
    lines = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    actual = make_df(spark, zip(lines), "line string").select("line", tokens("line"))
    assert_same_rows(actual, [(line, brute_force.split_tokens(line)) for line in lines])


def test_count_tokens_accepts_custom_column_name(spark):
    df = make_df(
        spark, zip(["Hi, hi!", " hi", "", "!!!", None, "don't"]), "`my.text` string"
    )
    expected = [("Hi", 1), ("hi", 2), ("", 2), ("don", 1), ("t", 1)]
    assert_same_rows(df.transform(count_tokens, "my.text"), expected)


def test_text_scan(spark, tables_dir):
    expected = brute_force.extract_file_lines(
        read_stored_rows(tables_dir, "text_files")
    )
    assert_same_rows(words.text_scan(spark, tables_dir), expected)


def test_word_count_job(spark, tables_dir):
    lines = brute_force.extract_file_lines(read_stored_rows(tables_dir, "text_files"))
    counts = Counter(
        token for _, line in lines for token in brute_force.split_tokens(line)
    )
    expected = [(f"{token}: {n}",) for token, n in counts.items()]
    assert_same_rows(words.word_count_job(spark, tables_dir), expected)


def test_each_ill_formed_subpart_becomes_one_replacement_character(spark, tmp_path):
    # Generate malformed input from every four-byte sequence of UTF-8 boundary values.
    boundary_bytes = b"A\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"
    content = b"\n".join(
        bytes(sequence) for sequence in itertools.product(boundary_bytes, repeat=4)
    )
    (tmp_path / "bytes.txt").write_bytes(content)
    lines = read_lines(spark, str(tmp_path)).select("line")
    assert_same_rows(lines, zip(brute_force.split_file_lines(content)))


def test_read_lines_selects_files_by_glob(spark, tmp_path):
    (tmp_path / "a1.txt").write_text("one")
    (tmp_path / "a2.txt.gz").write_bytes(gzip.compress(b"two"))
    (tmp_path / "b.txt").write_text("three")
    assert_same_rows(
        read_lines(spark, f"{tmp_path}/a*").select("line"), [("one",), ("two",)]
    )


def test_read_lines_repartitions_large_gzip_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallydiff.sources.text_files._LARGE_PACKED_BYTES", 100)
    (tmp_path / "large.txt.gz").write_bytes(gzip.compress(b"same\n" * 100_000))
    (tmp_path / "small.txt.gz").write_bytes(gzip.compress(b"other"))
    lines = read_lines(spark, str(tmp_path))
    assert_same_rows(lines.groupBy("line").count(), [("same", 100_000), ("other", 1)])
    partition_sizes = lines.groupBy(F.spark_partition_id()).count()
    assert max(n for _, n in to_tuples(partition_sizes)) < 40_000


def test_read_lines_accepts_empty_file_but_rejects_unmatched_glob(spark, tmp_path):
    (tmp_path / "empty.txt").touch()
    assert read_lines(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/*.log")
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path), names="*.log")


def test_read_lines_rejects_zip_archives(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "texts.zip", "w") as archive:
        archive.writestr("a.txt", "words")
    with pytest.raises(Exception, match="Unpack zip archives first"):
        read_lines(spark, str(tmp_path)).collect()


def test_word_count_rejects_empty_or_existing_output_path(spark, tmp_path):
    (tmp_path / "a.txt").write_text("keep me")
    with pytest.raises(ValueError, match="output path"):
        count_words_in_files(spark, str(tmp_path), "")
    with pytest.raises(FileExistsError):
        count_words_in_files(spark, str(tmp_path), str(tmp_path))
    assert (tmp_path / "a.txt").read_text() == "keep me"


def test_export_files_writes_to_new_directory_with_special_characters(
    spark, awkward_dir, tmp_path
):
    files_df = read_table(spark, awkward_dir, "text_files")
    output_dir = tmp_path / "in put+\u00e9@1"
    export_files(files_df, str(output_dir))

    assert list(tmp_path.iterdir()) == [output_dir]
    exported_contents = [
        path.read_bytes() for path in output_dir.rglob("*") if path.is_file()
    ]
    assert_same_rows(files_df.select("file_bytes"), zip(exported_contents))
    path_col = stored_path(spark, str(output_dir), F.col("file_uri"))
    paths_df = read_lines(spark, str(output_dir)).select(path_col)
    assert set(to_tuples(paths_df)) <= set(to_tuples(files_df.select("file_path")))
    with pytest.raises(FileExistsError):
        export_files(files_df, str(output_dir))


def test_unicode_word_count(spark, tables_dir):
    def is_word_char(char):
        category = unicodedata.category(char)
        return category[0] in "LM" or category == "Nd" or char == "_"

    counts = Counter()
    for (line,) in read_stored_rows(tables_dir, "text_lines", "line"):
        normalized = unicodedata.normalize("NFC", line or "")
        cleaned = "".join(char if is_word_char(char) else " " for char in normalized)
        counts.update(word.lower() for word in cleaned.split())
    assert_same_rows(words.unicode_word_count(spark, tables_dir), counts.items())


def test_unicode_words_ignore_case_and_normalization_form_but_not_accents(spark):
    lines = make_df(
        spark, [("Caf\u00e9 CAFE\u0301 cafe, \u4f60\u597d a=\u0338b",)], "line string"
    )
    expected = [("caf\u00e9", 2), ("cafe", 1), ("\u4f60\u597d", 1), ("a", 1), ("b", 1)]
    assert_same_rows(count_unicode_words(lines), expected)


def test_map_elements(spark, tables_dir):
    def strip_accents(line):
        decomposed = unicodedata.normalize("NFKD", line)
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    rows = read_stored_rows(tables_dir, "text_lines", "text_id", "line_no", "line")
    expected = [
        (text_id, line_no, line and strip_accents(line))
        for text_id, line_no, line in rows
    ]
    assert_same_rows(words.map_elements(spark, tables_dir), expected)
