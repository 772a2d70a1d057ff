"""Evaluate models on held-out rows or on synthetic data with a known structure."""

import random

import numpy as np
import pytest

from fantally.models.text_classifier import TextClassifier
from fantally.plans import streams
from fantally.plans.shared_sql import POSTS
from fantally.sources.tables import read_table
from fantally.streaming.records import ToneScoring
from tests.support import make_df, collect_sorted_rows, run_sql

VALID_LABELS_SQL = "tone_labels WHERE text NOT NULL AND tone NOT NULL"


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], (None, None)), ([("", "only")], ("only", 1.0))],
    ids=["no examples", "one label"],
)
def test_classifier_handles_fewer_than_two_classes(spark, examples, expected):
    model = TextClassifier.fit(
        make_df(spark, examples, "text string, label string"), "label"
    )
    scored = model.predict(
        make_df(spark, [(None,), ("new words",)], "text string"), "guess"
    )
    assert collect_sorted_rows(scored) == [(None, *expected), ("new words", *expected)]


def test_classifier_is_robust_to_heavily_duplicated_training_text(spark):
    examples = [
        (f"they were {word} in the second half of game {game}", label)
        for word, label in [("great", "praise"), ("awful", "criticism")]
        for game in range(300)
    ]
    duplicates = [("bravo bravo what a side this is and what a night", "praise")] * 3000
    model = TextClassifier.fit(
        make_df(spark, examples + duplicates, "text string, tone string"), "tone"
    )
    unseen = make_df(
        spark, [("they were great in the second half of game day",)], "text string"
    )
    assert collect_sorted_rows(model.predict(unseen, "guess").select("guess")) == [
        ("praise",)
    ]


def test_streaming_tone_predictions_agree_with_unanimous_labels(
    spark, larger_dir, tmp_path
):
    scored = streams.stream_tone_scoring(spark, larger_dir, str(tmp_path)).toPandas()
    labels = run_sql(
        f"SELECT text, tone FROM {VALID_LABELS_SQL}", larger_dir
    ).to_pandas()
    label_stats = labels.groupby("text")["tone"].agg(["size", "nunique", "first"])
    unanimous = (
        scored["text"]
        .map(label_stats.query("size > 1 and nunique == 1")["first"])
        .dropna()
    )
    assert (scored["predicted_tone"][unanimous.index] == unanimous).mean() >= 0.9
    assert scored.groupby("text")["predicted_tone"].nunique().max() == 1

    unseen = scored[~scored["text"].isin(labels["text"])]["predicted_tone"]
    assert all((unseen == tone).mean() >= 0.03 for tone in set(labels["tone"]))

    path = f"{tmp_path}/tone_scoring"
    job = ToneScoring(read_table(spark, larger_dir, "teams"), path, f"{path}/model")
    counts = scored.groupby(["team", "predicted_tone"]).size()
    assert collect_sorted_rows(job.read_counts()) == [
        (*key, count) for key, count in counts.items()
    ]


def test_every_streamed_mention_is_scored(spark, odd_dir):
    mentions = run_sql(
        f"WITH {POSTS} SELECT file_id, id, text, team FROM mention", odd_dir
    )
    scored = streams.stream_tone_scoring(spark, odd_dir).dropna(subset="predicted_tone")
    assert collect_sorted_rows(scored.drop("predicted_tone")) == collect_sorted_rows(
        mentions
    )
