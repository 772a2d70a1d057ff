"""Tests for detecting templates that many accounts post about different teams. All posts are synthetic."""

import re

from fantally.operators import wording
from tests.support import make_df, get_physical_plan, collect_sorted_rows

MENTIONS_SCHEMA = "text string, team string, user_name string"


def test_counts_duplicate_posts_and_excludes_missing_names_from_user_count(spark):
    rows = [
        *[("Go Arl #arl", "Arl", "ann")] * 2,
        ("Go Kite #KITE", "Kite", "ann"),
        ("Go Kite #kite", "Kite", "Ann"),
        ("Go Osk #osk", "Osk", None),
        ("Go Osk #osk", "Osk", ""),
        ("go Arl #arl", "Arl", "ann"),
        ("go Kite #kite", "Kite", "ann"),
        ("Arl! #arl", "Arl", "ann"),
        ("Arl! #arl", "Arl", "bo"),
        (None, "Arl", "ann"),
        (None, "Kite", None),
        ("Go Arl #arl", None, "bo"),
    ]
    campaigns_df = wording.detect_campaigns(
        make_df(spark, rows, MENTIONS_SCHEMA), min_users=2, min_teams=2
    )
    assert collect_sorted_rows(campaigns_df) == [
        (None, 2, 2, 2),
        ("Go {team} #", 6, 2, 3),
    ]
    assert (
        collect_sorted_rows(
            wording.detect_campaigns(make_df(spark, [], MENTIONS_SCHEMA))
        )
        == []
    )


def test_skewed_wording_is_partitioned_by_account_without_row_expansion(
    spark, as_if_large, monkeypatch
):
    rows = [("Go #tag", f"Team {i % 7}", f"fan{i % 500}") for i in range(2000)]
    mentions_df = make_df(spark, rows, MENTIONS_SCHEMA)
    original_checkpoint = type(mentions_df).checkpoint
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(mentions_df), "checkpoint", capture_plan_and_checkpoint)
    campaigns_df = wording.detect_campaigns(mentions_df)
    plan = "".join([*plans, get_physical_plan(campaigns_df)])
    assert collect_sorted_rows(campaigns_df) == [("Go #", 2000, 500, 7)]
    assert not re.search("Expand|ObjectHashAggregate|Broadcast", plan)
    assert re.search(r"hashpartitioning\(wording#\d+, account#\d+, \d+\)", plan)
