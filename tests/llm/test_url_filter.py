"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fantally.llm import plans, url_filter
from fantally.llm.url_filter import (
    build_index,
    find_keys,
    extract_host,
    match_url_rules,
    extract_path,
)
from tests.llm.corpus import as_multiset, make_documents_df
from tests.support import make_df, get_physical_plan, collect_sorted_rows

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://a.b",
    "x://A.B/X",
    "x://É.a.b/é/x",
    "x://a.b?q=/x",
    "x://a.b#/x",
    "x://a.b:80/x",
    "x://u@a.b/x",
    "x://xa.b/x",
    "x://..a.b/x",
    "x://a.b./x",
    "x://b/x?u=y://a.b/",
    "x://a.b/x\ny",
    "x://" + "a." * 3000 + "b/" + "x" * 100_000,
    "x://a.b/x",
    "x://a.b/x",
]


def reference_verdict(url, rules):
    host, path = re.match(
        "(?s)([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (host == domain or host.endswith("." + domain))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def collect_verdicts(spark, index, urls):
    pages_df = make_documents_df(spark, [(url,) for url in urls], "url string")
    verdicts_df = pages_df.select(
        extract_host("url"), extract_path("url"), match_url_rules(index, "url")
    )
    return [
        (host, path, *rule_match) for host, path, rule_match in verdicts_df.collect()
    ]


@pytest.mark.parametrize("copy_to_executors", [False, True])
def test_longest_matching_rule_takes_precedence(
    spark, monkeypatch, tmp_path, copy_to_executors
):
    monkeypatch.setattr(url_filter, "KEYS_PER_SHARD", 4)
    rng = random.Random(1)

    def make_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 3)))
        return host, "/".join(["", *rng.choices("xyé", k=3)])[: rng.randrange(7)]

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)]
    rules += [("a.b", "/x", "allow"), ("a.b", "/x", "block")]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(make_host_and_path()) for _ in range(400)
    ]
    index = build_index(
        make_documents_df(spark, rules, RULES_SCHEMA),
        f"{tmp_path}/a b",
        copy_to_executors,
    )
    assert as_multiset(collect_verdicts(spark, index, urls)) == as_multiset(
        reference_verdict(url, rules) for url in urls
    )


def test_hash_collision_is_not_a_match():
    entries = pa.record_batch(
        {"digest": [-5, 7, 7, 7, 9], "key": ["a", "b", "c", "d", "e"]}
    )
    actual = find_keys(
        entries, np.array([7, 7, 9, 8, 10, -5]), pa.array(list("dxxcea"))
    )
    assert list(actual) == [3, 0]


def test_malformed_rules_are_normalized_or_ignored(spark, tmp_path):
    rules = [
        ("A.b", None, "block"),
        ("c", "x", "block"),
        (None, "/", "block"),
        ("d", "/", None),
    ]
    index = build_index(
        make_df(spark, [*rules, ("", "", "block")], RULES_SCHEMA), str(tmp_path)
    )
    actual = collect_verdicts(spark, index, ["x://a.b", "x://c/xy", "x://d/", None])
    assert as_multiset(row[2:] for row in actual) == as_multiset(
        [("a.b", "block"), ("c/x", "block"), (None, "allow"), (None, "allow")]
    )


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark, tmp_path):
    index = build_index(make_df(spark, [], RULES_SCHEMA), str(tmp_path))
    assert collect_verdicts(spark, index, ["x://a/b"]) == [("a", "/b", None, "allow")]
    assert collect_verdicts(spark, index, []) == []


def test_sample_verdicts_match_reference_without_shuffling_or_reading_html(
    spark, larger_dir
):
    rules = spark.sql(plans.URL_RULES).collect()
    pages_df = plans.read_table(spark, larger_dir, "pages")
    verdicts_df = plans.url_verdicts(spark, larger_dir)
    expected = [
        (page.page_id, *reference_verdict(page.url, rules))
        for page in pages_df.collect()
    ]
    assert collect_sorted_rows(verdicts_df) == sorted(expected)
    assert not re.search("Exchange|html", get_physical_plan(verdicts_df))
