"""Tests for the quality classifier's features, boosted trees and held-out accuracy."""

import math

import numpy as np
import pytest

from fantally.llm import plans
from fantally.llm.boosting import fit_forest
from fantally.llm.documents import sample_labelled_documents
from fantally.llm.quality import document_statistics, fit_quality, quality_score
from tests.llm.corpus import make_documents_df, in_fold, edge_case_documents, texts
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_count_bytes_words_and_lines():
    actual = document_statistics(b"Go Go $1 go.\r\n\nGo Go $1 go.\nend")._asdict()
    assert not any(document_statistics(b""))
    expected = {
        "upper_share": 4 / 31,
        "symbol_share": 2 / 31,
        "log_words": math.log(10),
        "distinct_word_share": 4 / 9,
        "top_word_share": 4 / 9,
        "doubled_word_share": 2 / 9,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_flattened_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.3) != (rows[:, 1] > -0.2)
    forest = fit_forest(rows[:2000], labels[:2000].astype(float), 30, 3, 0.3)
    probabilities = forest.probability(rows[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.97

    for row, probability in zip(rows[2000:2020], probabilities):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_predicts_held_out_labels(spark, largest_dir):
    scores_pdf = plans.quality_scores(spark, largest_dir).toPandas()
    assert list(scores_pdf["held_out"]) == [
        in_fold(doc_id, 5, 0) for doc_id in scores_pdf["doc_id"]
    ]
    assert (scores_pdf["predicted"] == (scores_pdf["score"] >= 0.3)).all()
    labels_pdf = plans.read_table(spark, largest_dir, "labels").toPandas()
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].merge(labels_pdf)
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() > 0.97


def test_training_sample_is_bounded_deduplicated_and_unambiguous(spark):
    labels = [
        (1, 0),
        (1, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (4, 1),
        (5, 7),
        (6, 1),
        (None, 1),
    ]
    input_df = make_documents_df(spark, edge_case_documents())
    labels = make_df(spark, labels, LABELS_SCHEMA)
    sample_df = sample_labelled_documents(input_df, labels, "quality", 10)
    assert collect_sorted_rows(sample_df.drop("text")) == [
        (1, False),
        (2, True),
        (6, True),
    ]
    assert sample_labelled_documents(input_df, labels, "quality", 2).count() == 2


def test_edge_case_scores_depend_only_on_text(spark):
    input_df = make_documents_df(spark, edge_case_documents())
    forest = fit_quality(
        input_df,
        make_df(spark, [(1, 0), (4, 0), (5, 1), (6, 1), (2, None)], LABELS_SCHEMA),
    )
    scored_rows = input_df.select("text", quality_score(forest, "text")).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(edge_case_documents()) and len(
        set(scored_rows)
    ) == len(scores)
    assert (
        0 < scores[None] == scores[""] < 0.5 < scores[edge_case_documents()[4][1]] < 1
    )


def test_score_is_one_half_without_training_data(spark):
    forest = fit_quality(texts(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_sorted_rows(
            texts(spark, [None, "a"]).select(quality_score(forest, "text"))
        )
        == [(0.5,)] * 2
    )
    assert texts(spark, []).select(quality_score(forest, "text")).collect() == []
