"""Tests comparing column expressions with pure-Python equivalents on hand-picked and random strings."""

import csv
import io
import random
import re
import unicodedata
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lower, regexp_extract

from fantally.functions import posts, text, times
from fantally.operators.words import count_normalized_tokens
from fantally.plans.text import normalized_token_frequency
from fantally.sources.feed_csv import FIELDS, with_parsed_fields
from tests import awkward
from tests.support import make_df, collect_sorted_rows, run_sql

ALPHABET = (
    "aabBIz09_''##  \t\r\n\v\f.,-éİß中文😀ﬁＦ\N{KELVIN SIGN}\N{NO-BREAK SPACE}\x85"
)


def random_texts(count, alphabet=ALPHABET):
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(count)]


TEXTS = [*awkward.TEXTS, *awkward.BODIES, *random_texts(2000)]


def evaluate(spark, column_fn, values):
    df = make_df(spark, enumerate(values), "place int, value string")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", column_fn(col("value")))
        )
    ]


def words_in(value):
    return [word.lower() for word in re.findall("[A-Za-z0-9'一-鿿]+", value)]


def hashtags_in(value):
    return list(
        dict.fromkeys(tag.lower() for tag in re.findall(r"(?a)(?<!\w)#(\w+)", value))
    )


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (
            text.lines,
            lambda value: [line.decode() for line in value.encode().splitlines()],
        ),
        (text.tokens, lambda value: re.findall("[A-Za-z0-9']+|[一-鿿]+", value)),
        (
            text.pieces,
            lambda value: [token.decode() for token in value.encode().split()],
        ),
        (text.words, words_in),
        (posts.hashtags, hashtags_in),
    ],
    ids=["lines", "tokens", "pieces", "words", "hashtags"],
)
def test_tokenization_matches_python_reference(spark, function, plain):
    assert evaluate(spark, function, TEXTS) == [plain(value or "") for value in TEXTS]


def test_ascii_lower_preserves_non_ascii_characters(spark):
    expected = [value and value.encode().lower().decode() for value in TEXTS]
    assert evaluate(spark, text.ascii_lower, TEXTS) == expected


@pytest.mark.parametrize(
    "tags", [["a", "ab", "aa", "b_", "z0", "i"], ["A", "a.", ""], []]
)
def test_hashtag_pattern_matches_first_known_hashtag(spark, tags):
    pattern = posts.hashtag_pattern(tags)
    values = random_texts(3000, "aaAbBiİ_z0### .")
    actual = evaluate(
        spark, lambda value: lower(regexp_extract(value, pattern, 1)), values
    )
    assert actual == [
        next((tag for tag in hashtags_in(v) if tag in tags), "") for v in values
    ]


def normalized_counts(bodies):
    tokens = [
        token.decode() for body in bodies if body for token in body.encode().split()
    ]
    normalized = [unicodedata.normalize("NFKC", token).lower() for token in tokens]
    trimmed = [re.sub(r"\A[^a-z0-9]+|[^a-z0-9]+\Z", "", token) for token in normalized]
    return sorted(Counter(filter(None, trimmed)).items())


def test_normalized_token_counts_on_edge_case_texts(spark):
    texts_df = make_df(spark, [(value,) for value in TEXTS], "body string")
    assert collect_sorted_rows(
        count_normalized_tokens(texts_df, "body")
    ) == normalized_counts(TEXTS)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_normalized_token_counts_on_essays(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bodies = run_sql("SELECT body FROM essays", data_dir)["body"].to_pylist()
    assert collect_sorted_rows(
        normalized_token_frequency(spark, data_dir)
    ) == normalized_counts(bodies)


def test_timestamp_parsing_is_strict(spark):
    expected = {
        "2025-06-12T14:02:40.306000+00:00": datetime(2025, 6, 12, 14, 2, 40, 306000),
        "2025-06-12T01:00:00+05:30": datetime(2025, 6, 11, 19, 30),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
        "2025-06-12T14:02:40": None,
        "2025-02-29T00:00:00Z": None,
        "2025-06-12T24:00:00Z": None,
    }
    assert evaluate(spark, times.parse_instant, expected) == list(expected.values())


def test_timestamps_round_trip_through_iso_utc(spark):
    def round_trip(value):
        return times.parse_instant(times.iso_utc(times.parse_instant(value)))

    expected = evaluate(spark, times.parse_instant, awkward.TIMES)
    assert evaluate(spark, round_trip, awkward.TIMES) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_records_written_by_csv_module(spark, quoting):
    values = iter(random_texts(2000, 'ab,,"""\\ \t#é😀'))
    records = [
        (post_id, *(next(values) for _ in range(4))) for post_id in range(-250, 250)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = make_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert collect_sorted_rows(
        with_parsed_fields(lines_df).select(*FIELDS, "problem")
    ) == [
        (post_id, *(value or None for value in fields), None)
        for post_id, *fields in records
    ]


def test_parses_field_with_many_escaped_quotes(spark):
    lines_df = make_df(spark, [('1,t,u,"' + 'a,""' * 100_000 + '",AR',)], "line string")
    assert collect_sorted_rows(
        with_parsed_fields(lines_df).select("text", "country")
    ) == [('a,"' * 100_000, "AR")]


def test_malformed_lines_report_first_validation_error(spark):
    # Synthetic lines, deliberately malformed for this test.
    expected_problems = {
        '1,t,u,"cut': "quote",
        "x,t": "short",
        "x,t,u,text,AR,extra": "long",
        "2147483648,t,u,text,AR": "bad_id",
        ",t,u,text,AR": None,
    }
    lines_df = make_df(spark, [(line,) for line in expected_problems], "line string")
    assert (
        dict(
            collect_sorted_rows(with_parsed_fields(lines_df).select("line", "problem"))
        )
        == expected_problems
    )
