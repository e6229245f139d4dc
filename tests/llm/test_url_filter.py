"""Tests for URL rule matching against a brute-force scan, and for hash collisions in the digest index."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardlens.llm import queries, sql
from cardlens.llm.digest_index import DigestIndex, Segment
from cardlens.llm.url_filter import UrlRules
from cardlens.runtime import create_local_dataframe
from tests.llm.support import sort_rows, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"


def test_query_matches_sql(spark, data_dir):
    assert_same_rows(
        queries.url_verdicts(spark, data_dir).toArrow(),
        run_sql(data_dir, sql.URL_VERDICTS),
    )


def test_multi_segment_rule_index_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_address(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xé/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (*generate_address(3, 5), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    addresses = [generate_address(5, 7) for _ in range(1000)]
    expected = []
    for i, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (i, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])
        )
    pages_df = create_local_dataframe(
        spark,
        [(i, f"https://{host}{path}?q") for i, (host, path) in enumerate(addresses)],
        PAGE_SCHEMA,
    )
    url_rules = UrlRules.of(
        create_local_dataframe(spark, rules, RULE_SCHEMA), segment_bytes=1000
    )
    assert len(url_rules.index.file_names) > 4
    assert sort_rows(url_rules.judge(pages_df).collect()) == sort_rows(expected)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("Site.test", None, "allow"), (None, "/", "allow"), ("", "", "allow")]
    rules += [("b", "x", "allow"), ("bx", "", None)]
    deeply_nested_host = "a." * 100_000 + "site.test"
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("site.test/no-scheme", "", "", None),
        ("HTTP://WWW.SITE.TEST/A\nb#c?d", "www.site.test", "/A\nb", "site.test"),
        ("://site.test?x=http://other/", "site.test", "", "site.test"),
        ("http://Énotsite.test", "Énotsite.test", "", None),
        ("http://site.test:80/", "site.test:80", "/", None),
        ("http://bx", "bx", "", None),
        (f"http://{deeply_nested_host}/", deeply_nested_host, "/", "site.test"),
    ] * 2
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA)
    )
    verdicts_df = UrlRules.of(create_local_dataframe(spark, rules, RULE_SCHEMA)).judge(
        pages_df, default="block"
    )
    expected = [(None, *case[1:], "allow" if case[3] else "block") for case in cases]
    assert sort_rows(verdicts_df.collect()) == sort_rows(expected)


def test_empty_rule_set_uses_default_verdict(spark):
    row = (
        UrlRules.of(create_local_dataframe(spark, [], RULE_SCHEMA))
        .judge(create_local_dataframe(spark, [(1, None)], PAGE_SCHEMA))
        .first()
    )
    assert (row.rule, row.verdict) == (None, "allow")


def test_lookup_resolves_digest_collisions_by_comparing_keys():
    entries = pa.table(
        {"digest": [7, -3, 7], "key": [b"one", b"", b"two"], "value": [1, 2, 3]}
    )
    segment = Segment(np.frombuffer(Segment.serialise(entries), np.uint8))
    keys = pa.array([b"two", b"one", b"three", b"", b"one"], pa.large_binary())
    assert segment.lookup(np.array([7, 7, 7, -3, 8]), keys).tolist() == [3, 1, 0, 2, 0]


def test_build_rejects_index_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="at most 10 "):
        DigestIndex.build(
            create_local_dataframe(spark, [("key", 1)], "key string, value int"),
            max_bytes=10,
        )
