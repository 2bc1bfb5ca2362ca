"""Test the URL filter's range join against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from tallydiff.llm.queries import URL_RULES, url_verdicts
from tallydiff.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tallydiff.session import session_settings
from tests.llm.corpora import ascii_lower, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_stored_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http:///es/",
    "http://example.org",
    "http://example.org?/es/",
    "http://EXAMPLE.Org/es/#x",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org./es/",
    "http://.example.org/es/\n",
    "http://example.org:80/es/",
    "http://example.organic/es/",
    "http://\u00c9.\U0001f600.com/de/\u00e9?u=http://a.org/",
    "a b://org/en/1",
    "http://" + "a." * 20_000 + "example.org/en/1" + "0" * 50_000,
]


def reference_url_verdict(url, rules, default="allow"):
    after_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", after_scheme).groups()
    host = ascii_lower(host)
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "page_id bigint, url string"))


def test_sample_page_verdicts_match_brute_force(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *reference_url_verdict(url, URL_RULES)) for page_id, url in pages
    ]
    assert_same_rows(url_verdicts(spark, sample_dir), expected)


@pytest.mark.parametrize("rules", [URL_RULES, []])
def test_handles_edge_case_urls_duplicate_rows_and_null_ids(spark, rules):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (None, EDGE_CASE_URLS[7]),
        (None, None),
        (None, ""),
    ]
    actual = apply_url_rules(
        make_pages_df(spark, rows), make_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert_same_rows(
        actual, [(i, *reference_url_verdict(url, rules, "block")) for i, url in rows]
    )


def test_nested_rules_across_many_partitions_with_skewed_urls(spark):
    rng = random.Random(4)

    def random_address(max_parts):
        labels = rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_parts))
        return ".".join(labels), "/" + "".join(
            rng.choices("x/\U0001f600", k=rng.randrange(max_parts))
        )

    rules = [(*random_address(3), rng.choice(["allow", "block"])) for _ in range(150)]
    urls = ["http://" + "".join(random_address(5)) for _ in range(1000)] + [
        "http://a.b/xx"
    ] * 500
    with session_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        actual = apply_url_rules(
            make_pages_df(spark, enumerate(urls)), make_df(spark, rules, RULES_SCHEMA)
        )
        assert_same_rows(
            actual,
            [(i, *reference_url_verdict(url, rules)) for i, url in enumerate(urls)],
        )


def test_rules_with_nulls(spark):
    rules = [
        ("A.org", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/", None),
    ]
    rows = enumerate(["http://a.org", "http://b.net/", None])
    actual = apply_url_rules(
        make_pages_df(spark, rows), make_df(spark, rules, RULES_SCHEMA)
    )
    expected = [(0, "a.org", "block"), (1, None, "allow"), (2, None, "allow")]
    assert_same_rows(actual.drop("host", "path"), expected)
