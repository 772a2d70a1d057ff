"""Test that small lookups are broadcast and large lookups are joined with salted hot keys."""

import pytest
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from fantally.operators import bloom
from fantally.operators.joins import join_lookup, join_null_safe, join_sparse
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    count_rows_per_partition,
)

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 11 != 0, col("id") % 997)
    return spark.range(0, NUM_ROWS, numPartitions=64).withColumn("key", key)


@pytest.fixture
def lookup(rows):
    return rows.filter(col("key") < 900).groupBy("key").count()


def test_small_lookup_is_broadcast(rows, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(rows, lookup, "key", "count")
    )


@pytest.mark.parametrize("weight", ["count", None])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_uses_salted_sort_merge_join(
    as_if_large, rows, lookup, weight, how
):
    joined = join_lookup(rows, lookup, "key", weight, how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        rows.join(lookup, "key", how)
    )
    assert max(count_rows_per_partition(joined)) < NUM_ROWS / 4


def test_hot_key_matches_each_lookup_row_once(as_if_large, rows, lookup):
    duplicated = lookup.withColumn("copy", explode(lit([1, 2])))
    assert collect_sorted_rows(
        join_lookup(rows, duplicated, "key", "count")
    ) == collect_sorted_rows(rows.join(duplicated, "key"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    hash_col = xxhash64("id")
    bloom_filter = bloom.BloomFilter(
        df.filter("id < 1000").select(hash_col), bits_per_hash=16
    )
    candidates, rejected = bloom_filter.split(df, hash_col)
    assert rejected.filter("id < 1000").isEmpty()
    assert candidates.count() == 50_000 - rejected.count() < 1000 + 500


@pytest.mark.parametrize("filter_words", [bloom.MOST_WORDS, 1])
def test_sparse_join_matches_inner_join(
    as_if_large, monkeypatch, rows, lookup, filter_words
):
    monkeypatch.setattr(bloom, "MOST_WORDS", filter_words)
    assert collect_sorted_rows(join_sparse(rows, lookup, "key")) == collect_sorted_rows(
        rows.join(lookup, "key")
    )


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, [(None, 1), ("a", 2), ("b", 3)], "key string, one int")
    right = make_df(spark, [(None, 4), ("a", 5)], "key string, other int")
    joined = join_null_safe(left, right, ["key"], "left")
    assert collect_sorted_rows(joined) == [(None, 1, 4), ("a", 2, 5), ("b", 3, None)]
