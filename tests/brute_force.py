"""Pure Python reference implementations, written independently of the Spark code."""

import bz2
import gzip
import json
import re


def split_tokens(line):
    """Split on separators and drop trailing empty tokens. An empty line yields one empty token."""
    tokens = re.split(r"\W+", line, flags=re.ASCII)
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def words(line):
    return [token for token in split_tokens(line or "") if token]


def split_file_lines(content):
    lines = re.split("\r\n|\r|\n", content.decode("utf-8-sig", "replace"))
    return lines if lines[-1] else lines[:-1]


def extract_file_lines(files):
    decompressors = {
        ".txt": bytes,
        ".txt.gz": gzip.decompress,
        ".txt.bz2": bz2.decompress,
    }
    return [
        (path, line)
        for _, path, content, _ in files
        for suffix, decompress in decompressors.items()
        if path.endswith(suffix)
        for line in split_file_lines(decompress(content))
    ]


def parse_json(text):
    """Parse one JSON value. Raise ``ValueError`` for anything else, including NaN and Infinity."""
    return json.loads(text, parse_constant=int)


def parse_json_array(text):
    try:
        value = parse_json(text or "")
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def validate_record(body, columns):
    """Return ``(reason, field_name, values)``, where ``values`` is set only for a valid record."""
    if not (body or "").strip(" \t\r\n"):
        return "empty", None, None
    try:
        record = parse_json(body)
    except ValueError:
        return "malformed", None, None
    if not isinstance(record, dict):
        return "not_object", None, None
    for name in columns:
        if name not in record:
            return "missing_field", name, None
        if not isinstance(record[name], str):
            return "null_field" if record[name] is None else "not_string", name, None
    return None, None, [record[name] for name in columns]
