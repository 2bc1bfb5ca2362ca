"""Tests for strict JSON decoding against Python's parser. The malformed inputs are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallydiff.functions.metrics import FIELDS
from tallydiff.jobs.consolidate import consolidate_snapshot
from tallydiff.jobs.ingest import (
    ingest_long_form,
    ingest_payloads,
    ingest_records,
    publish_snapshots,
)
from tallydiff.operators.events import extract_app_events, build_daily_snapshots
from tallydiff.operators.payloads import explode_payloads
from tallydiff.operators.records import validate_records, decode_records
from tallydiff.queries import records
from tallydiff.sources.json_files import (
    read_first_record_keys,
    read_json_arrays,
    read_json_lines,
)
from tallydiff.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_stored_rows, to_tuples

VALID_BODY = '{"a":"001","b":"x"}'
EDGE_CASE_BODIES = [
    None,
    " \t\r\n",
    "\x0c",
    VALID_BODY,
    VALID_BODY + VALID_BODY,
    VALID_BODY + " x",
    VALID_BODY + "]",
    VALID_BODY + ",1",
    VALID_BODY + ",1]",
    VALID_BODY + "\u00a0",
    "\ufeff" + VALID_BODY,
    f"[{VALID_BODY}]",
    '{"b":"x","c":1,"\\u0061":"\\"\\\\\\n\\ud83d\\ude00"}',
    '{"a":"","b":" "}',
    '{"a":1,"a":"last","b":"x"}',
    '{"a":"first","a":null,"b":"x"}',
    '{"a":{"z":1,"z":2},"b":"x"}',
    '{"A":"1","b":"x"}',
    '{"c":{"a":"1"},"b":"x"}',
    '{"a":"1","b":true}',
    '{"a":"1","b":1e999}',
    '{"a":"1","b":"x",}',
    '{"a":"1","b":"x","c":NaN}',
    '{"a":"1","b":"x","c":01}',
    '{"a":"1","b":"x","c":"\t"}',
    '{"a":"1","b":"\\x"}',
    '{"a":"1","b":"x"/* note */}',
    "{'a':'1','b':'x'}",
]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def make_bodies_df(spark, bodies):
    return make_df(spark, enumerate(bodies), "id int, body string")


def generate_mutated_json(count):
    rng = random.Random(1)
    for _ in range(count):
        chars = list('{"a": "1", "c": [-2.5e1, {"b": null}], "b": "x\\ty", "a": "2"}')
        for _ in range(rng.randrange(1, 3)):
            start = rng.randrange(len(chars) + 1)
            noise = rng.choices('{}[]",: \\ab01', k=rng.randrange(3))
            chars[start : start + rng.randrange(4)] = noise
        yield "".join(chars)


def test_record_validation_matches_python_parser(spark):
    bodies = [*EDGE_CASE_BODIES, *generate_mutated_json(20_000)]
    values = F.when(F.isnull("reason"), F.array("record.a", "record.b"))
    validated = validate_records(make_bodies_df(spark, bodies), ["a", "b"])
    actual = validated.select("id", "reason", "field_name", values)
    expected = [
        (i, *brute_force.validate_record(body, "ab")) for i, body in enumerate(bodies)
    ]
    assert len({row[1] for row in expected}) == 7
    assert_same_rows(actual, expected)


def test_column_names_support_special_characters(spark):
    names = ["sdk.version", "a`b", "it's", "two words"]
    decoded = decode_records(
        make_bodies_df(spark, [json.dumps({name: name for name in names})]), names
    )
    assert decoded.columns == ["id", *names]
    assert_same_rows(decoded, [(0, *names)])


@pytest.mark.parametrize("columns", [["dau", "DAU"], ["id"], []])
def test_invalid_column_lists_are_rejected(spark, columns):
    with pytest.raises(ValueError):
        decode_records(make_bodies_df(spark, [VALID_BODY]), columns)


def test_strict_decoding_raises_on_invalid_record_even_for_count(spark):
    assert (
        decode_records(
            make_bodies_df(spark, [VALID_BODY]), ["a", "b"], strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Invalid record: missing_field b"):
        decode_records(
            make_bodies_df(spark, [VALID_BODY, '{"a":"1"}']), ["a", "b"], strict=True
        ).count()


def test_failed_strict_ingest_commits_no_rows(spark, tmp_path):
    with pytest.raises(Exception, match="Invalid record: empty"):
        ingest_records(
            make_bodies_df(spark, [VALID_BODY, None]),
            f"{tmp_path}/out",
            ["a"],
            strict=True,
        )
    assert not list(tmp_path.glob("out/outcome=*"))


def test_invalid_records_are_quarantined_unchanged(spark, tmp_path):
    accepted = ingest_records(
        make_bodies_df(spark, [VALID_BODY, ' {"a": 1}']), f"{tmp_path}/out", ["a"]
    )
    assert_same_rows(accepted, [(0, "001")])
    quarantine = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    assert_same_rows(quarantine.drop("a"), [(1, ' {"a": 1}', "not_string", "a")])


def test_invalid_entries_are_quarantined_with_reason(spark, tmp_path):
    invalid_by_reason = {
        "empty": None,
        "malformed": "[",
        "not_array": "{}",
        "unnamed_pair": '[{"column": 1}]',
        "repeated_name": '[{"column": "x"}, {"column": "x"}]',
    }
    bodies = [
        '[{"column": "x.y", "value": "1"}, {"column": "z", "value": 2}]',
        *invalid_by_reason.values(),
    ]
    entries = make_df(spark, enumerate(bodies), "entry_id int, pairs string")
    assert_same_rows(
        ingest_long_form(entries, f"{tmp_path}/out", ["x.y", "z"]), [(0, "1", None)]
    )
    quarantine = spark.read.parquet(f"{tmp_path}/out/outcome=quarantined")
    assert_same_rows(quarantine.select("reason", "pairs"), invalid_by_reason.items())


def test_json_array_explode(spark, tables_dir):
    expected = {}
    for payload_id, payload in read_stored_rows(
        tables_dir, "snapshot_payloads", "payload_id", "payload"
    ):
        for pos, item in enumerate(brute_force.parse_json_array(payload) or []):
            app_id = item.get("app_id") if isinstance(item, dict) else None
            app_id = app_id if isinstance(app_id, str) else None
            expected[payload_id, pos] = (
                JSON_TYPE_NAMES.get(type(item), "number"),
                app_id,
                item,
            )

    rows = to_tuples(records.json_array_explode(spark, tables_dir))
    assert len(rows) == len(expected)
    for payload_id, pos, json_type, app_id, element in rows:
        assert not set(element) & set("\r\n")
        assert (json_type, app_id, json.loads(element)) == expected[payload_id, pos]


def test_exploded_elements_preserve_exact_values(spark):
    def parse_lossless(text):
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)

    elements = [
        "1e999",
        "-1.5E-400",
        "1234567890" * 4 + "12",
        "0." + "3" * 45,
        "9" * 1500,
    ]
    elements += [
        '"\\ud800"',
        '{"app_id":\r\n"7", "n": [1e2]}',
        "[" * 1200 + "]" * 1200,
        "9" * 37,
    ]
    payloads = [f" [ true ,\n{element} , 0.10]" for element in elements]
    exploded = explode_payloads(
        make_df(spark, enumerate(payloads), "payload_id int, payload string")
    )
    rows = sorted(to_tuples(exploded.select("payload_id", "pos", "kind", "element")))
    assert [parse_lossless(row[3]) for row in rows] == [
        item for payload in payloads for item in parse_lossless(payload)
    ]
    json_types = [row[2] for row in rows[1::3]]
    assert json_types == [*["number"] * 5, "string", "object", "array", "number"]
    assert not any(set(row[3]) & set("\r\n") for row in rows)


def test_records_exceeding_spark_parser_limits_are_validated_by_syntax(spark):
    extras = ['"' + "x" * 21_000_000 + '"', "1" * 1001, "[" * 1000 + "]" * 1000]
    valid = [f'{{"a": "0\\u00e9", "extra": {extra}, "b": ""}}' for extra in extras]
    invalid = [
        valid[1][:-1],
        valid[2] + "{}",
        "[" * 100_000,
        valid[1].replace('"b"', '"c"'),
    ]
    validated = validate_records(make_bodies_df(spark, valid + invalid), ["a", "b"])
    expected = (
        [(None, "0\u00e9")] * 3
        + [("malformed", None)] * 3
        + [("missing_field", "0\u00e9")]
    )
    assert_same_rows(validated.select("reason", "record.a"), expected)


@pytest.mark.parametrize("problem", ["nested too deeply", "too long"])
def test_valid_but_unreadable_json_raises_descriptive_error(spark, problem):
    value = (
        '"' + "x" * 21_000_000 + '"'
        if problem == "too long"
        else "[" * 99_999 + "]" * 99_999
    )
    with pytest.raises(Exception, match=problem):
        decode_records(make_bodies_df(spark, [f'{{"a": {value}}}']), ["a"]).count()


def test_consolidated_snapshot_passes_strict_decoding(spark, awkward_dir, tmp_path):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("metric_records", "metric_pairs")
    )
    snapshot = consolidate_snapshot(*tables, str(tmp_path))
    lines = read_json_lines(spark, f"{tmp_path}/json_lines").select("body")
    assert_same_rows(
        decode_records(lines, strict=True), to_tuples(snapshot.select(*FIELDS))
    )
    for form, reason in {"wide": "malformed", "long": "incomplete"}.items():
        quarantine = spark.read.parquet(f"{tmp_path}/{form}/outcome=quarantined")
        assert (reason,) in to_tuples(quarantine.select("reason"))


def test_ingest_payloads_writes_json_lines_and_quarantines_invalid_payloads(
    spark, tmp_path
):
    payloads = [f"[\n{VALID_BODY},\n{VALID_BODY}, null]", "[]", VALID_BODY, "[1", None]
    ingest_payloads(
        make_df(spark, enumerate(payloads), "payload_id int, payload string"),
        str(tmp_path),
    )
    lines = read_json_lines(spark, f"{tmp_path}/json_lines").select("body")
    assert_same_rows(lines, zip([VALID_BODY, VALID_BODY, "null"]))
    quarantine = spark.read.parquet(f"{tmp_path}/elements/outcome=quarantined")
    expected = [(2, "not_array"), (3, "malformed"), (4, "empty")]
    assert_same_rows(quarantine.select("payload_id", "reason"), expected)


def test_reads_elements_and_first_record_keys_from_json_array_files(spark, tmp_path):
    (tmp_path / "1 \u00e9%.json").write_text(
        '\ufeff[\n {"z": "1", "a": "2"},\n {"late": "3"}\n]'
    )
    (tmp_path / "2.json").write_text('[{"other": "4"}]')
    assert read_first_record_keys(spark, str(tmp_path)) == ["z", "a"]
    assert read_json_arrays(spark, str(tmp_path)).count() == 3

    (tmp_path / "0.json").write_text("[]")
    with pytest.raises(ValueError, match="no first record"):
        read_first_record_keys(spark, str(tmp_path))
    (tmp_path / "3.json").write_text(VALID_BODY)
    with pytest.raises(Exception, match="Not a JSON array"):
        read_json_arrays(spark, str(tmp_path)).count()


def test_event_app_id_requires_unsigned_integer_literal(spark):
    app_ids = {"0": "000", "7": "007", "1234": "1234", '"x", "n": -0.5, "k": 12': "012"}
    invalid = [
        "-0",
        "-7",
        "7.0",
        "7e0",
        "07",
        '"7"',
        "1000000000",
        "null",
        "[7]",
        '7, "n": -01',
    ]
    props = make_df(
        spark, [(f'{{"k": {k}}}',) for k in [*app_ids, *invalid]], "props string"
    )
    events = props.withColumn("ts", F.localtimestamp())
    assert_same_rows(extract_app_events(events).select("app_id"), zip(app_ids.values()))


def test_published_snapshots_pass_strict_decoding(spark, awkward_dir, tmp_path):
    snapshots = build_daily_snapshots(read_table(spark, awkward_dir, "events"))
    published = publish_snapshots(snapshots, f"{tmp_path}/out")
    partition_df = read_json_lines(
        spark, f"{tmp_path}/out/report_date=2024-02-29"
    ).select("body")
    expected = to_tuples(published.where("dt = '0229'").select(*FIELDS))
    assert_same_rows(decode_records(partition_df, strict=True), expected)
