"""Test the code paths and physical plan properties that only matter at scale."""

import re
from pathlib import Path

import pytest

from fantally.operators import joins, teams
from fantally.plans import (
    feed,
    feed_sql,
    mentions,
    mentions_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from fantally.sources.tables import read_tables
from fantally.streaming import replay
from tests.support import assert_matches_sql, get_physical_plan, write_tables


def make_plan_params(sql_module, *plans):
    return [
        pytest.param(plan, getattr(sql_module, plan.__name__.upper()), id=plan.__name__)
        for plan in plans
    ]


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        *make_plan_params(
            text_sql, text.word_tfidf, text.word_collocations, text.vocabulary_growth
        ),
        *make_plan_params(
            feed_sql, feed.feed_producer_health, feed.feed_redelivered_files
        ),
        *make_plan_params(feed_sql, feed.feed_redelivery_compaction),
        *make_plan_params(streams_sql, streams.stream_feed_archive),
        *make_plan_params(
            streams_sql,
            streams.stream_leader_changes,
            streams.stream_watermarked_mentions,
        ),
        *make_plan_params(
            mentions_sql,
            mentions.mention_ranking_history,
            mentions.user_team_loyalty,
            mentions.flood_adjusted_ranking,
            mentions.team_distinctive_words,
            mentions.watch_term_mentions,
            mentions.template_tone_counts,
            mentions.hashtag_components,
            mentions.hashtag_nearest_team,
        ),
    ],
)
def test_salted_joins_and_partitioned_windows_match_reference_sql(
    spark, as_if_large, awkward_dir, plan, sql
):
    assert_matches_sql(plan(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    ("plan", "sql"),
    make_plan_params(
        mentions_sql, mentions.post_first_mention, mentions.mention_all_tags_ranking
    ),
)
def test_dictionary_too_large_to_inline_is_joined(
    spark, monkeypatch, awkward_dir, plan, sql
):
    monkeypatch.setattr(teams, "INLINE_TAGS", 2)
    assert_matches_sql(plan(spark, awkward_dir), sql, awkward_dir)


def test_stream_matches_thousands_of_tags_with_common_prefix(spark, tmp_path):
    tables = {
        "teams": [(f"t{n}", f"Team {n // 2}", "TT") for n in range(5000)],
        "posts": [
            (n % 5, n, None, None, f"#T{n * 7} #t{n}x #t{n}", None) for n in range(1000)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    records = streams.stream_post_mentions(spark, data_dir)
    assert_matches_sql(records, streams_sql.STREAM_POST_MENTIONS, data_dir)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    ("plan", "sql"),
    make_plan_params(
        streams_sql, streams.stream_post_mentions, streams.live_mention_ranking_job
    ),
)
def test_stream_joins_dictionary_too_large_to_inline(
    spark, monkeypatch, awkward_dir, plan, sql, broadcast_bytes
):
    monkeypatch.setattr(teams, "INLINE_TAGS", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert_matches_sql(plan(spark, awkward_dir, portions=2), sql, awkward_dir)


def test_csv_replay_handles_many_files_and_oversized_file(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(replay, "LINES_PER_FILE", 3)
    lines = [
        (file_id, n, f"{n},t,u,#arl,AR") for file_id in range(1001) for n in (1, 2)
    ]
    lines += [(-1, n, f"{n},t,u,#arl,AR") for n in range(1, 11)]
    data_dir = write_tables(tmp_path, {"feed_lines": lines})
    archive = streams.stream_feed_archive(spark, data_dir)
    assert_matches_sql(archive, streams_sql.STREAM_FEED_ARCHIVE, data_dir)


@pytest.mark.parametrize(
    "plan",
    [
        mentions.user_team_loyalty,
        streams.stream_mention_ledger,
        streams.stream_leader_changes,
        streams.stream_watermarked_mentions,
    ],
)
def test_posts_table_is_not_checkpointed(spark, monkeypatch, larger_dir, plan):
    posts, files = read_tables(spark, larger_dir, "posts", "feed_files")
    original_checkpoint = type(posts).checkpoint
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    def list_checkpoint_files():
        checkpoint_dir = Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        )
        return set(checkpoint_dir.glob("rdd-*/part-*"))

    monkeypatch.setattr(type(posts), "checkpoint", checkpoint_spy)
    before = list_checkpoint_files()
    plan(spark, larger_dir).collect()
    assert (
        sum(file.stat().st_size for file in list_checkpoint_files() - before)
        <= 100 * files.count()
    )


def test_read_tables_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_tables(session, sample_dir, "posts")
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "plan", [mentions.post_first_mention, feed.feed_time_normalize]
)
def test_row_level_transforms_avoid_shuffles_joins_and_python_udfs(
    spark, sample_dir, plan
):
    assert not re.search(
        "Exchange|Join|Python", get_physical_plan(plan(spark, sample_dir))
    )


def test_counting_mentions_reads_only_text_and_country(spark, sample_dir):
    plan = get_physical_plan(mentions.country_top_teams(spark, sample_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<text:string,country:string>"
    ]


def test_top_words_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(text.word_top50(spark, sample_dir))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "plan",
    [
        mentions.watch_term_mentions,
        mentions.untagged_team_names,
        mentions.template_tone_counts,
        mentions.hashtag_near_misses,
        mentions.team_audience_overlap,
        mentions.team_co_mentions,
    ],
)
def test_matching_avoids_cartesian_and_nested_loop_joins(spark, sample_dir, plan):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(plan(spark, sample_dir))
    )
