"""Tests that source mixing meets its targets, is unbiased and is independent of partitioning."""

import random
import re

import numpy as np
import pytest

from fantally.llm import mixing, plans
from tests.llm.corpus import as_multiset, make_documents_df, edge_case_documents, texts
from tests.support import make_df, get_physical_plan, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w\t" * size, None, source)
        for doc_id, (source, size) in enumerate(pairs)
    ]
    return make_documents_df(spark, rows)


def assert_meets_targets(plan):
    for _, rows in plan.groupby("source", dropna=False):
        target = rows["target"].iloc[0]
        source_size = rows["size"].sum()
        assert (rows["source_size"] == source_size).all()
        assert (
            abs((rows["size"] * rows["copies"]).sum() - target)
            <= rows["size"].max() / 2 + 1e-6
        )
        assert ((rows["copies"] - target / max(source_size, 1)).abs() < 1)[
            rows["size"] > 0
        ].all()
    assert plan["copies"].between(0, 3).all()


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": [100] * 8, "a": [10], "é": [40, 60], "😀": [0], None: [90]}
    plan = mixing.plan_mix(make_sized_documents(spark, sizes), (1, 2, 3)).toPandas()
    targets = dict(zip(plan["source"], plan["target"]))
    assert targets == pytest.approx({"Z": 400, "a": 30, "é": 300, "😀": 0, None: 270})
    assert_meets_targets(plan)


def test_deep_tree_meets_targets_without_length_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    sizes = random.Random(1).choices([1, 10, 100], k=6000)
    input_df = make_sized_documents(
        spark, {"hot": sizes, "small": sizes[:3000], "unweighted": [5]}
    )
    weights_df = make_df(
        spark,
        [("hot", 1.0), ("small", 4.0), ("small", None), ("gone", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan = mixing.plan_mix(input_df, weights_df)
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        mixing.plan_mix(input_df.repartition(7), weights_df)
    )

    plan = plan.toPandas()
    assert_meets_targets(plan)
    sampling_rates = plan.groupby(["source", "size"])["copies"].mean()
    assert list(sampling_rates) == pytest.approx([0.3] * 3 + [2.4] * 3 + [0], abs=0.05)


def test_pivot_samples_short_documents_at_expected_rate(spark):
    input_df = make_sized_documents(spark, {f"s{i}": [3, 5] for i in range(3000)})
    plan = mixing.plan_mix(input_df, [1], share=0.625).toPandas()
    assert plan[plan["size"] == 3]["copies"].mean() == pytest.approx(0.625, abs=0.03)


def test_distributes_copies_across_duplicate_rows(spark):
    plan = mixing.plan_mix(
        make_documents_df(spark, [(1, "a b", None, "s")] * 10), [1], share=1.3
    )
    assert sorted(row.copies for row in plan.collect()) == [1] * 7 + [2] * 3


def test_replicates_edge_case_rows_according_to_plan(spark):
    rows = edge_case_documents()
    input_df = make_documents_df(spark, rows)
    plan = mixing.plan_mix(input_df, (1, 2, 3))
    mixed_df = mixing.mix_documents(input_df, (1, 2, 3))
    word_counts = [
        (row[0], row[3], len(re.findall("[^ \t-\r]+", row[1] or ""))) for row in rows
    ]
    assert as_multiset(
        plan.select("doc_id", "source", "size").collect()
    ) == as_multiset(word_counts)
    assert_meets_targets(plan.toPandas())
    assert mixed_df.dtypes == input_df.dtypes
    expected = [
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    ]
    assert as_multiset(mixed_df.select("doc_id", "source").collect()) == as_multiset(
        expected
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )


def test_sample_mix_targets_sum_to_corpus_size(spark, sample_dir):
    plan = plans.source_mix(spark, sample_dir).toPandas()
    assert_meets_targets(plan)
    assert plan.groupby("source")["target"].first().sum() == pytest.approx(
        plan["size"].sum()
    )
    assert np.array_equal(plan["taken"], plan["size"] * plan["copies"])


@pytest.mark.parametrize("values", [[], [None, ""]])
def test_input_without_words_returns_empty_mix(spark, values):
    assert mixing.mix_documents(texts(spark, values), (1, 2, 3)).collect() == []
