"""Small edge-case versions of the standard tables, with nulls, ties, duplicates and skewed keys.

All data is synthetic, and the malformed text and JSON are intentional.
"""

import bz2
import gzip
import json
import random
from datetime import datetime, timedelta

from tallydiff.functions.metrics import FIELDS

EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "?!",
    " indented start",
    "trailing mark!",
    "don't x_1 3.14",
    "caf\u00e9 cafe\u0301 \u00c9T\u00c9",
    "\u4f60\u597d \U0001f600 ok",
    "\u039f\u0394\u039f\u03a3 \u0130stanbul \ufb01ne",
    "a=\u0338b \u0301c",
    "no\u00a0break\u0085next\u2028line\x0cfeed",
    "\u2028",
    "echo echo echo",
    "lonely pair",
    "w" * 5000,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "N/A",
    "-1",
    "1,204",
    "12.0",
    "012",
    " 12",
    "12\n",
    "1" * 10,
    "\uff11",
]
EDGE_CASE_IDS = [None, "", " ", "000", "42", " 042", "042 ", "7", "07", "A7", "0a7"]
EDGE_CASE_DAYS = [
    None,
    "",
    "0230",
    "317",
    "2024-03-17",
    "1301",
    "0000",
    "0229",
    "0301\n",
]
EDGE_CASE_JSON = [
    None,
    "",
    " \t\r\n",
    "null",
    '"text"',
    "12",
    "[]",
    "{}",
    "[{}]",
    "[1]",
    "oops",
    "[] []",
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    payloads = _make_payloads(rng)
    return {
        "text_lines": _make_text_lines(rng),
        "text_files": _make_text_files(),
        "documents": _make_documents(rng),
        "curr_snapshot": _with_duplicates(
            rng, [_random_fields(rng) for _ in range(120)]
        ),
        "base_snapshot": _with_duplicates(
            rng, [_random_fields(rng) for _ in range(90)]
        ),
        "metric_records": _records(rng),
        "metric_pairs": _make_entries(rng),
        "snapshot_payloads": payloads,
        "compare_requests": _requests(rng, len(payloads)),
        "app_reports": _make_reports(rng),
        "events": _make_events(rng),
    }


def _maybe_edge_case(rng, default, edge_cases, edge_case_rate=0.15):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_timestamp(rng):
    month_day = rng.choice([(2, 28), (2, 29), (3, 1), (3, 9), (3, 10)])
    return datetime(2024, *month_day) + timedelta(minutes=30 * rng.randrange(9))


def _random_line(rng):
    words = [
        _maybe_edge_case(rng, f"w{int(rng.paretovariate(0.6))}", ["the"], 1 / 3)
        for _ in range(6)
    ]
    return _maybe_edge_case(rng, " ".join(words), EDGE_CASE_LINES, 0.3)


def _make_text_lines(rng):
    rows = []
    for _ in range(400):
        written_at = _random_timestamp(rng)
        arrived_at = written_at + timedelta(
            seconds=rng.choice([-1, 0, 5, 7200, 7201, 90000])
        )
        text_id = _maybe_edge_case(rng, rng.randrange(-3, 30), [1], 1 / 3)
        corpus = _maybe_edge_case(rng, f"c{text_id % 3}", [None, ""])
        written_at = _maybe_edge_case(rng, written_at, [None])
        rows.append(
            (
                text_id,
                rng.randrange(40),
                _random_line(rng),
                corpus,
                written_at,
                arrived_at,
            )
        )
    latest_ts = datetime(2024, 3, 20)
    special_cases = [
        (97, None, "silent"),
        (98, "?!", "silent"),
        (99, "all equally rare", "flat"),
    ]
    return _with_duplicates(rng, rows) + [
        (i, 1, line, name, latest_ts, latest_ts) for i, line, name in special_cases
    ]


def _make_text_files():
    mixed_bytes = b"\xef\xbb\xbfa b\nb\r\nc\rd\n\n\xe9t\xe9 \xed\xa0\x80 \xf0\x9f\x98\n\xef\xbb\xbfe"
    files = [
        ("a/plain.txt", mixed_bytes),
        ("a/plain.txt", b"same path\n"),
        ("a/packed.txt.gz", gzip.compress(mixed_bytes)),
        ("a/packed.txt.bz2", bz2.compress(mixed_bytes)),
        ("a/members.txt.gz", gzip.compress(b"one\ntw") + gzip.compress(b"o\n")),
        ("a/streams.txt.bz2", bz2.compress(b"one\ntw") + bz2.compress(b"o\n")),
        ("b/empty.txt", b""),
        ("b/empty.txt.gz", gzip.compress(b"")),
        ("b/empty.txt.bz2", bz2.compress(b"")),
        ("b/only mark.txt", b"\xef\xbb\xbf"),
        ("b/only mark.txt.bz2", bz2.compress(b"\xef\xbb\xbf")),
        ("b/marked blank.txt", b"\xef\xbb\xbf\n"),
        ("b/blank lines.txt", b"\n\r\r\n"),
        ("_hidden/.dot/_name.txt", b"hidden"),
        ("../k=v//[x]*{1,2}:50%+\u00e9@home.txt", b"strange name"),
        ("b/left.txt.tmp", b"leftover"),
        ("b/blob.bin", b"\x00\x01"),
    ]
    return [
        (i, path, content, datetime(2024, 3, 1))
        for i, (path, content) in enumerate(files)
    ]


def _make_documents(rng):
    def make_text():
        return "".join(
            (_random_line(rng) or "") + rng.choice(["\n", "\r\n", "\r", " "])
            for _ in range(4)
        )

    texts = [None, "", "\n", *(make_text() for _ in range(40))]
    return [
        (i, text, rng.choice(["en", "EN", None]), "web", 0)
        for i, text in enumerate(texts)
    ]


def _random_fields(rng, apps=60):
    app_id = _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, f"{rng.randrange(apps):03d}", EDGE_CASE_IDS),
        ["042"],
        1 / 3,
    )
    metrics = [
        _maybe_edge_case(rng, str(rng.choice([0, 10, 20, 20, 40])), EDGE_CASE_NUMBERS)
        for _ in range(3)
    ]
    return (
        app_id,
        *metrics,
        _maybe_edge_case(rng, f"03{rng.randrange(1, 18):02d}", EDGE_CASE_DAYS),
    )


def _random_json_object(rng, corruption_rate, extra_keys=(), apps=60):
    members = [
        (key, value or "") for key, value in zip(FIELDS, _random_fields(rng, apps))
    ]
    members += [(key, "5") for key in extra_keys]
    rng.shuffle(members)
    if rng.random() < corruption_rate:
        key = rng.choice(FIELDS)
        if rng.random() < 0.5:
            members = [member for member in members if member[0] != key]
        value = rng.choice(
            [None, 7, 1.5, True, ["x"], {"app_id": "x"}, 'a"b\\c\n\u00e9']
        )
        members.insert(rng.randrange(6), (rng.choice([key, key, key.upper()]), value))
    return "{" + ", ".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in members) + "}"


def _maybe_corrupt_json(rng, text):
    return _maybe_edge_case(
        rng, text, [*EDGE_CASE_JSON, text[:-3], text + text, f"\n {text}\t"], 0.2
    )


def _records(rng):
    def choose_side():
        return _maybe_edge_case(
            rng, rng.choice(["current", "base"]), [None, "BASE"], 0.05
        )

    rows = [
        (
            i,
            choose_side(),
            _maybe_corrupt_json(rng, _random_json_object(rng, 0.3)),
            _random_timestamp(rng),
        )
        for i in range(300)
    ]
    large_value_cases = [
        ("current", "9", "1000"),
        ("current", "9", "0999"),
        ("base", "10", "999"),
    ]
    return _with_duplicates(rng, rows) + [
        (
            i,
            side,
            json.dumps(dict(zip(FIELDS, ("large", *metrics, "", "")))),
            datetime(2024, 3, 1),
        )
        for i, (side, *metrics) in enumerate(large_value_cases, 300)
    ]


def _make_entries(rng):
    edge_case_pairs = [
        {"value": "1"},
        {"column": 3},
        {"column": "dau"},
        {"column": "DAU"},
        "x",
        None,
    ]

    def make_pairs_json():
        values = (
            _maybe_edge_case(rng, value, [3, {"a": "b"}], 0.05)
            for value in _random_fields(rng)
        )
        pairs = [
            {"column": name, "value": value} for name, value in zip(FIELDS, values)
        ]
        return json.dumps(
            [_maybe_edge_case(rng, pair, edge_case_pairs, 0.06) for pair in pairs]
        )

    return _with_duplicates(
        rng,
        [
            (i, _maybe_corrupt_json(rng, make_pairs_json()), _random_timestamp(rng))
            for i in range(120)
        ],
    )


def _make_payloads(rng):
    extra_key_choices = [
        ["sdk.version"],
        ["base_dau"],
        ["database_id"],
        ["base_x"],
        ["DAU"],
        [""],
    ]
    non_objects = ["null", "2.5", '"s"', "[1]", "true"]

    def make_payload():
        extra_keys = _maybe_edge_case(rng, [], extra_key_choices, 0.3)
        objects = (
            _random_json_object(rng, 0.05, extra_keys, apps=5)
            for _ in range(rng.randrange(1, 7))
        )
        elements = (_maybe_edge_case(rng, text, non_objects, 0.04) for text in objects)
        return _maybe_corrupt_json(rng, "[" + ",\n".join(elements) + "]")

    feeds = ["hot", "hot", "Hot", "other", "", None]
    return [
        (i, rng.choice(feeds), make_payload(), _random_timestamp(rng))
        for i in range(150)
    ]


def _requests(rng, n_payloads):
    formulas = [
        "z=dau+base_dau",
        " z = dau * dt ",
        "dau=dau-base_dau",
        "z=dau+base_base_x",
        None,
    ]
    filters = [
        "where z>dau",
        "where dau<base_dau",
        "where  dau = base_dau ",
        None,
        None,
    ]
    id_pairs = [(i, i - 1) for i in range(1, 40)] + [
        (50, 51),
        (51, 52),
        (52, 50),
        (53, 52),
    ]
    for _ in range(400):
        current_id = _maybe_edge_case(
            rng, rng.randrange(60, n_payloads), [None, 999], 0.05
        )
        base_id = rng.choice([current_id, 3, rng.randrange(n_payloads + 5)])
        id_pairs.append((current_id, _maybe_edge_case(rng, base_id, [None], 0.05)))
    return [
        (
            i,
            current_id,
            base_id,
            _maybe_edge_case(
                rng,
                rng.choice(formulas),
                ["", "z=dau+", "z=DAU+dau", "z=dau/dt", "z=dau+1"],
            ),
            _maybe_edge_case(
                rng, rng.choice(filters), ["", "where", "where visits>z", "dau=dau"]
            ),
            _random_timestamp(rng),
        )
        for i, (current_id, base_id) in enumerate(id_pairs)
    ]


def _make_reports(rng):
    return _with_duplicates(
        rng,
        [
            (i, *_random_fields(rng, apps=12), _random_timestamp(rng))
            for i in range(700)
        ],
    )


def _make_events(rng):
    values = [
        "1234",
        "999999999",
        "1000000000",
        "-3",
        "7.0",
        "7e0",
        '"7"',
        "null",
        '"x", "k": 0',
    ]
    edge_case_props = [
        *EDGE_CASE_JSON,
        '{"K": 7}',
        '{"k": 7} x',
        *(f'{{"k": {value}}}' for value in values),
    ]
    return [
        (
            rng.randrange(300),
            _maybe_edge_case(rng, _random_timestamp(rng), [None]),
            _maybe_edge_case(rng, rng.randrange(25), [None]),
            rng.choice(["purchase", "purchase", "Purchase", "click", None]),
            1.0,
            _maybe_edge_case(
                rng, f'{{"k": {rng.choice([7, 7, 42])}}}', edge_case_props, 0.4
            ),
        )
        for _ in range(400)
    ]
