"""Test ranks and running aggregates over groups that span many partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, floor

from fantally.operators.ordering import (
    greatest_before,
    least_before,
    running_sum,
    top,
    with_rank,
    with_running_aggregate,
    with_running_aggregate_by_period,
)
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    count_rows_per_partition,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "place int, key string, value bigint"
KEYS = ["hot", None, "", "a", "b"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = rng.choices(KEYS, weights=[6, 3, 1, 1, 1], k=3000)
    return [
        (position, key, rng.randrange(-50, 50)) for position, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    ("running", "plain"),
    [
        (running_sum, lambda values: accumulate(values)),
        (greatest_before, lambda values: [None, *accumulate(values, max)]),
        (least_before, lambda values: [None, *accumulate(values, min)]),
    ],
    ids=["sum", "greatest", "least"],
)
def test_running_aggregates_carry_across_partitions(spark, rows, running, plain):
    expected = []
    for key in KEYS:
        positions, _, values = zip(*(row for row in rows if row[1] == key))
        expected += zip(positions, plain(values))
    df = make_df(spark, rows, SCHEMA)
    result = with_running_aggregate(df, "so_far", running("value"), ["place"], ["key"])
    assert collect_sorted_rows(result.select("place", "so_far")) == sorted(expected)
    values = {"so_far": running("value")}
    period = floor(col("place") / 7)
    result = with_running_aggregate_by_period(df, values, period, ["place"], ["key"])
    assert collect_sorted_rows(result.select("place", "so_far")) == sorted(expected)


def test_global_rank_keeps_partitions_small(spark, rows):
    ranked = with_rank(make_df(spark, rows, SCHEMA), [desc("value"), "place"])
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert collect_sorted_rows(ranked) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert max(count_rows_per_partition(ranked)) < len(rows) / 5
    assert "Exchange" not in get_physical_plan(ranked)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_rank_handles_fewer_rows_than_partitions(spark, rows, size):
    ranked = with_rank(make_df(spark, rows[:size], SCHEMA), [desc("place")])
    assert collect_sorted_rows(ranked.select("rank", "place")) == [
        (n + 1, size - n - 1) for n in range(size)
    ]


@pytest.mark.parametrize("count", [0, 3, 1200])
def test_top_returns_first_n_rows_per_group(spark, rows, count):
    expected = []
    for key in KEYS:
        group = sorted(
            (row for row in rows if row[1] == key), key=lambda row: (row[2], row[0])
        )
        expected += [(row[0], rank) for rank, row in enumerate(group[:count], start=1)]
    result = top(make_df(spark, rows, SCHEMA), count, ["value", "place"], ["key"])
    assert collect_sorted_rows(result.select("place", "rank")) == sorted(expected)
