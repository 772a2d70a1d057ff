"""Tests that sketches and samples stay within their stated error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, when

from fantally.operators import sketches
from fantally.operators.sampling import sample_per_group
from fantally.plans import estimates, streams
from fantally.plans.shared_sql import ESSAY_WORDS, POSTS, extract_words
from fantally.sources.outputs import read_published
from fantally.sources.tables import read_table
from fantally.streaming.frequencies import FrequentHashtags
from fantally.streaming.replay import split_by_hash, replay_rows
from fantally.streaming.runner import run_one_batch
from tests import awkward
from tests.support import make_df, collect_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write tables whose word, hashtag, account and delay cardinalities far exceed sketch capacity."""
    rng = random.Random(8)
    items = [f"w{int(rng.paretovariate(0.12))}" for _ in range(120_000)]
    timestamps = [
        awkward.START_TIME - timedelta(seconds=rng.expovariate(1e-5)) for _ in items
    ]
    tables = {
        "teams": awkward.TEAMS,
        "feed_files": [
            (file_id, "a_1.csv", awkward.START_TIME) for file_id in range(9)
        ],
        "essays": [(n, f"f{n % 3}", None, " ".join(items[n::40])) for n in range(40)],
        "posts": [
            (n % 9, n, timestamp.isoformat(), item, f"#arl #{item}", None)
            for n, (item, timestamp) in enumerate(zip(items, timestamps))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("long-tail"), tables)


@pytest.fixture(params=["long_tail", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


def assert_frequent_items_match(result_df, exact_counts, inverse_support):
    total = sum(exact_counts.values())
    max_error = total / inverse_support / 2
    reported = collect_sorted_rows(result_df)
    assert {item for item in exact_counts if exact_counts[item] >= 2 * max_error} <= {
        row[0] for row in reported
    }
    for item, estimate, reported_total in reported:
        assert exact_counts[item] >= max_error
        assert abs(estimate - exact_counts[item]) <= max_error
        assert reported_total == total


def test_frequent_words(spark, data_dir):
    exact_counts = dict(
        collect_sorted_rows(run_sql(f"WITH {ESSAY_WORDS} FROM frequency", data_dir))
    )
    assert_frequent_items_match(
        estimates.approx_frequent_words(spark, data_dir), exact_counts, 1000
    )


def test_streaming_frequent_hashtags(spark, data_dir):
    exact_counts = run_sql(
        f"WITH {POSTS} SELECT hashtag, count(*) FROM holds GROUP BY 1", data_dir
    )
    result_df = streams.stream_approx_hashtag_counts(spark, data_dir)
    assert_frequent_items_match(result_df, dict(collect_sorted_rows(exact_counts)), 200)


def test_saturated_hashtag_sketches_stay_within_error_bounds_after_restart(
    spark, monkeypatch, long_tail_dir, tmp_path
):
    monkeypatch.setattr(FrequentHashtags, "SHARDS", 2)
    exact_counts = run_sql(
        f"WITH {POSTS} SELECT hashtag, count(*) FROM holds GROUP BY 1", long_tail_dir
    )
    job = FrequentHashtags(spark, str(tmp_path))
    with replay_rows(
        read_table(spark, long_tail_dir, "posts"), split_by_hash("file_id", 3)
    ) as replay:
        while replay.land_next():
            run_one_batch(job, replay.stream, replay.checkpoint_dir)
    assert_frequent_items_match(
        job.read(), dict(collect_sorted_rows(exact_counts)), 200
    )


def test_vocabulary_size(spark, data_dir):
    exact_sql = f"""
        WITH used AS (SELECT folder, unnest({extract_words("body")}) AS word FROM essays)
        SELECT 'folder', folder, count(*), count(DISTINCT word) FROM used GROUP BY folder
        UNION ALL SELECT 'total', NULL, count(*), count(DISTINCT word) FROM used"""
    assert collect_sorted_rows(estimates.approx_vocabulary_size(spark, data_dir)) == [
        (*row, approx_count(num_distinct))
        for *row, num_distinct in collect_sorted_rows(run_sql(exact_sql, data_dir))
    ]


def test_daily_and_weekly_reach(spark, data_dir):
    exact_sql = f"""
        WITH {POSTS}, dated AS (SELECT *, posted_at::DATE AS day FROM mention WHERE day NOT NULL)
        SELECT team, day, count(*), count(DISTINCT account),
               (SELECT count(DISTINCT account) FROM dated week
                WHERE week.team = dated.team AND dated.day - week.day BETWEEN 0 AND 6)
        FROM dated GROUP BY team, day"""
    assert collect_sorted_rows(estimates.approx_team_reach(spark, data_dir)) == [
        (*row, approx_count(daily), approx_count(weekly))
        for *row, daily, weekly in collect_sorted_rows(run_sql(exact_sql, data_dir))
    ]


def test_stored_sketches_estimate_reach_for_arbitrary_date_range(
    spark, long_tail_dir, tmp_path
):
    estimates.approx_team_reach(spark, long_tail_dir, str(tmp_path))
    sketches_df = read_published(spark, f"{tmp_path}/audiences").filter(
        "day < '2025-03-08'"
    )
    exact_sql = f"""
        WITH {POSTS} SELECT team, count(*), count(DISTINCT account)
        FROM mention WHERE posted_at < '2025-03-08' GROUP BY team"""
    ((team, mentions, users),) = collect_sorted_rows(run_sql(exact_sql, long_tail_dir))
    assert collect_sorted_rows(sketches.estimate_reach(sketches_df)) == [
        (team, mentions, approx_count(users))
    ]


def test_delay_quantiles(spark, data_dir):
    exact_sql = f"""
        WITH {POSTS}
        SELECT landed_at::DATE, list(epoch_us(landed_at) - epoch_us(posted_at))
        FROM post JOIN listed USING (file_id) WHERE posted_at NOT NULL GROUP BY 1"""
    delays_us_by_day = dict(collect_sorted_rows(run_sql(exact_sql, data_dir)))
    actual = collect_sorted_rows(estimates.approx_post_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, len(delays_us_by_day[day])) for day in delays_us_by_day
    ]
    for day, num_posts, *quantiles in actual:
        delays_ms = sorted(delay // 1000 for delay in delays_us_by_day[day])
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert delay in delays_ms
            assert bisect_left(delays_ms, delay) <= (probability + 0.005) * num_posts
            assert bisect_right(delays_ms, delay) >= (probability - 0.005) * num_posts


def test_team_samples_have_exact_sizes_and_are_subsets_of_team_posts(spark, data_dir):
    population = run_sql(
        f"WITH {POSTS} SELECT team, file_id, id, text FROM mention", data_dir
    )
    group_sizes = Counter(population["team"].to_pylist())
    sample = collect_sorted_rows(estimates.post_sample_per_team(spark, data_dir))
    assert [row[:3] for row in sample] == [
        (team, slot, size)
        for team, size in sorted(group_sizes.items())
        for slot in range(1, min(size, 100) + 1)
    ]
    assert Counter((row[0], *row[3:]) for row in sample) <= Counter(
        collect_sorted_rows(population)
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [(key, i % 300) for i in range(500) for key in ("a", None)]

    def draw_sample(rows, num_partitions, seed):
        df = make_df(spark, rows, "key string, value int").repartition(num_partitions)
        return collect_sorted_rows(sample_per_group(df, "key", 20, seed))

    sample = draw_sample(rows, 1, seed=1)
    assert len(sample) == 40
    assert sample == draw_sample(rows[::-1], 7, seed=1)
    assert sample != draw_sample(rows, 1, seed=2)


def test_duplicate_rows_are_sampled_individually(spark):
    num_groups, sample_size = 50, 40
    value = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = (
        spark.range(num_groups * 600)
        .select(col("id") % num_groups, value)
        .toDF("key", "value")
    )
    num_duplicates = (
        sample_per_group(df, "key", sample_size).filter("value = -1").count()
    )
    assert abs(num_duplicates - num_groups * sample_size / 3) < 4 * math.sqrt(
        num_groups * sample_size * 2 / 9
    )


def test_rows_in_same_bucket_are_sampled_in_proportion_to_frequency(spark):
    num_groups, sample_size = 300, 4
    position = floor(col("id") / num_groups)
    value = when(position < 1000, position).otherwise(-floor(position / 5))
    df = (
        spark.range(num_groups * 2000)
        .select(col("id") % num_groups, value)
        .toDF("key", "value")
    )
    values = [
        value
        for *_, value in collect_sorted_rows(sample_per_group(df, "key", sample_size))
    ]
    assert len(values) == num_groups * sample_size
    assert abs(sum(value < 0 for value in values) - len(values) / 2) < 2 * math.sqrt(
        len(values)
    )
