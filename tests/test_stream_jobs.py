"""Test that streaming jobs process records exactly once across stops and crashes.

All posts in this module are synthetic.
"""

import os
import threading
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from fantally.plans import streams_sql
from fantally.plans.shared_sql import POSTS
from fantally.session import SHUFFLE_PARTITIONS, session_settings
from fantally.sources import storage
from fantally.sources.feed_csv import HEADER, watch_feed
from fantally.sources.tables import read_table, read_tables
from fantally.streaming.file_order import (
    LeaderChanges,
    MentionLedger,
    WatermarkedCounts,
)
from fantally.streaming.frequencies import FrequentHashtags, WordFrequency
from fantally.streaming.ranking import AuditedRanking, DeduplicatedCounts, LiveRanking
from fantally.streaming.records import FeedArchive, MentionRecords
from fantally.streaming.replay import (
    split_by_hash,
    replay_deliveries,
    replay_in_landing_order,
    replay_rows,
)
from fantally.streaming.runner import run_live, run_one_batch
from fantally.streaming.windows import HourlyRanking, TrendingHashtags, UserSessions
from tests import awkward
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

FREQUENT_HASHTAGS_SQL = f"""
WITH {POSTS}
SELECT hashtag, count(*) AS estimate, (SELECT count(*) FROM holds) AS total_uses
FROM holds GROUP BY hashtag HAVING estimate >= 0.75 * total_uses / 200"""


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail the second batch once, after its output is written but before it is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    batches_to_fail = {1}

    def foreach_batch_with_crash(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id in batches_to_fail:
                batches_to_fail.remove(batch_id)
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, write_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


def recover(replay, make_job):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replay.run(make_job())
    return replay.run(make_job())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(job, sql, id=job.__name__)
        for job, sql in {
            LiveRanking: streams_sql.LIVE_MENTION_RANKING_RESTART,
            DeduplicatedCounts: streams_sql.STREAM_DEDUPLICATED_MENTIONS,
            MentionRecords: streams_sql.STREAM_POST_MENTIONS,
            MentionLedger: streams_sql.STREAM_MENTION_LEDGER,
            LeaderChanges: streams_sql.STREAM_LEADER_CHANGES,
            WatermarkedCounts: streams_sql.STREAM_WATERMARKED_MENTIONS,
            HourlyRanking: streams_sql.STREAM_HOURLY_RANKING,
            UserSessions: streams_sql.STREAM_USER_SESSIONS,
            TrendingHashtags: streams_sql.STREAM_TRENDING_HASHTAGS,
            FrequentHashtags: FREQUENT_HASHTAGS_SQL,
        }.items()
    ],
)
def test_post_jobs_recover_from_crash(
    spark, crash_in_second_batch, awkward_dir, tmp_path, job, sql
):
    posts, files, teams = read_tables(
        spark, awkward_dir, "posts", "feed_files", "teams"
    )
    dependency = spark if job in (TrendingHashtags, FrequentHashtags) else teams
    if job in (MentionLedger, LeaderChanges, WatermarkedCounts):
        replay_context = replay_in_landing_order(posts, files, 3)
    else:
        replay_context = replay_rows(posts, split_by_hash("file_id", 3))
    with replay_context as replay:
        result = recover(replay, lambda: job(dependency, str(tmp_path)))
    assert_matches_sql(result, sql, awkward_dir)


def test_word_frequencies_recover_from_crash(
    spark, crash_in_second_batch, awkward_dir, tmp_path
):
    with replay_rows(
        read_table(spark, awkward_dir, "essays"), split_by_hash("essay_id", 3)
    ) as replay:
        result = recover(replay, lambda: WordFrequency(spark, str(tmp_path)))
    assert_matches_sql(result, streams_sql.STREAM_WORD_FREQUENCY, awkward_dir)


def test_file_log_recovers_from_crash(
    spark, crash_in_second_batch, awkward_dir, tmp_path
):
    posts, files, teams = read_tables(
        spark, awkward_dir, "posts", "feed_files", "teams"
    )
    job = AuditedRanking(teams, str(tmp_path))
    with replay_deliveries(
        posts, files, "audited", lambda count: -(-count // 5)
    ) as replay:
        log = recover(replay, lambda: job)
    assert_matches_sql(log, streams_sql.LIVE_FEED_REPLAY_JOB, awkward_dir)
    published = job.ranking_after(1).groupBy().sum("mentions")
    assert collect_sorted_rows(published) == collect_sorted_rows(
        log.filter("batch_no = 1")[["total_mentions"]].distinct()
    )


@pytest.fixture
def teams(spark):
    return make_df(spark, awkward.TEAMS, "teams")


def make_delivery_replay(spark, num_files, files_per_batch):
    posts = [(file_id, 1, "t", "u", "#arl", "AR") for file_id in range(num_files)]
    feed_files = [
        (file_id, "any", datetime(2025, 1, 1)) for file_id in range(num_files)
    ]
    tables = make_df(spark, posts, "posts"), make_df(spark, feed_files, "feed_files")
    return replay_deliveries(*tables, "audited", lambda _: files_per_batch)


def test_replay_removes_processed_files_from_source_dir(
    spark, teams, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    file_counts = []

    class RankingSpy(AuditedRanking):
        def _publish(self, posts, batch_id):
            file_counts.append(len(list(tmp_path.glob("replay-*/landed/**/*.csv"))))
            super()._publish(posts, batch_id)

    with make_delivery_replay(spark, 7, 2) as replay:
        log = replay.run(RankingSpy(teams, str(tmp_path / "output")))
    assert file_counts == [2, 2, 2, 1]
    assert collect_sorted_rows(log["file_id", "batch_no"]) == [
        (i, i // 2) for i in range(7)
    ]


def test_replay_of_small_files_uses_no_listing_job_and_few_tasks(
    spark, teams, tmp_path
):
    tracker = spark.sparkContext.statusTracker()
    batch_stats = []

    class RankingSpy(AuditedRanking):
        def _publish(self, posts, batch_id):
            (query,) = spark.streams.active
            batch_stats.append(
                (
                    tracker.getJobIdsForGroup(str(query.runId)),
                    posts.rdd.getNumPartitions(),
                )
            )

    high_open_cost = session_settings(
        spark, {"spark.sql.files.openCostInBytes": "128m"}
    )
    with high_open_cost, make_delivery_replay(spark, 200, 200) as replay:
        replay.run(RankingSpy(teams, str(tmp_path)))
    ((jobs_before_batch, num_partitions),) = batch_stats
    assert jobs_before_batch == []
    assert num_partitions <= spark.sparkContext.defaultParallelism


def test_shuffle_partitions_do_not_grow_with_feed_length(spark, monkeypatch):
    monkeypatch.setattr("fantally.streaming.replay.LEAST_BYTES_PER_TASK", 1)
    monkeypatch.setattr("fantally.streaming.replay._MOST_BYTES_PER_TASK", 1)
    partition_counts = []
    for num_files in (2, 20):
        with session_settings(spark, {SHUFFLE_PARTITIONS: "200"}), make_delivery_replay(
            spark, num_files, 1
        ):
            partition_counts.append(spark.conf.get(SHUFFLE_PARTITIONS))
    assert partition_counts[0] == partition_counts[1]


@pytest.fixture
def folders(tmp_path):
    """Return the input, checkpoint and output directory paths."""
    (tmp_path / "incoming").mkdir()
    return [str(tmp_path / name) for name in ("incoming", "checkpoint", "output")]


def write_feed_file(folder, name, *texts):
    records = [
        f"{post_id},t,u,{text},AR" for post_id, text in enumerate(texts, start=1)
    ]
    Path(folder, name).write_text("\n".join([HEADER, *records]))


def test_archive_ingests_each_file_exactly_once(spark, crash_in_second_batch, folders):
    input_dir, checkpoint_dir, output_dir = folders
    job = FeedArchive(spark, output_dir)
    posts = watch_feed(spark, input_dir)
    write_feed_file(input_dir, "a_1.csv", "one")
    assert run_one_batch(job, posts, checkpoint_dir)
    write_feed_file(input_dir, "a_2.csv", "two")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_one_batch(job, posts, checkpoint_dir)
    assert run_one_batch(job, posts, checkpoint_dir)
    assert not run_one_batch(job, posts, checkpoint_dir)
    archived = job.read().select("source_file", "text")
    assert collect_sorted_rows(archived) == [("a_1.csv", "one"), ("a_2.csv", "two")]


def test_feed_skips_only_header_empty_and_space_only_lines(spark, folders):
    input_dir, checkpoint_dir, output_dir = folders
    for i in range(1001):
        Path(input_dir, f"a_{i}.csv").write_text(
            "\n1,t,u,one,AR\n\t\n  \n\n2,t,u,two,AR\n"
        )
    job = FeedArchive(spark, output_dir)
    run_one_batch(job, watch_feed(spark, input_dir), checkpoint_dir)
    assert collect_sorted_rows(job.read().groupBy("id").count()) == [
        (None, 1001),
        (1, 1001),
        (2, 1001),
    ]


def test_file_with_old_modification_time_is_ingested(spark, folders):
    input_dir, checkpoint_dir, output_dir = folders
    job = FeedArchive(spark, output_dir)
    posts = watch_feed(spark, input_dir)
    write_feed_file(input_dir, "a_2.csv", "new")
    run_one_batch(job, posts, checkpoint_dir)
    write_feed_file(input_dir, "a_1.csv", "old")
    os.utime(f"{input_dir}/a_1.csv", (1e9, 1e9))
    run_one_batch(job, posts, checkpoint_dir)
    assert collect_sorted_rows(job.read().select("text")) == [("new",), ("old",)]


def test_max_batches_is_exact_and_each_ranking_snapshot_is_retained(
    spark, teams, folders
):
    input_dir, checkpoint_dir, output_dir = folders
    for i in range(3):
        write_feed_file(input_dir, f"a_{i}.csv", "#arl", "#arl", "#kite")
    published = []
    job = LiveRanking(teams, output_dir, lambda _, batch_id: published.append(batch_id))
    posts = watch_feed(spark, input_dir, files_per_batch=1)

    run_live(job, posts, checkpoint_dir, trigger_seconds=0, max_batches=2)
    assert published == [0, 1]
    run_live(job, posts, checkpoint_dir, trigger_seconds=0, max_batches=1)
    assert not run_one_batch(job, posts, checkpoint_dir)
    assert published == [0, 1, 2]
    assert collect_sorted_rows(job.as_of(0)) == [
        (1, "Arl", "AR", 2),
        (2, awkward.TEAMS[2][1], "AR", 1),
    ]
    assert collect_sorted_rows(job.read().select("rank", "mentions")) == [
        (1, 6),
        (2, 3),
    ]


def test_graceful_shutdown_completes_running_batch(spark, teams, folders):
    input_dir, checkpoint_dir, output_dir = folders
    write_feed_file(input_dir, "a_1.csv", "#arl")
    stop = threading.Event()
    job = LiveRanking(teams, output_dir, lambda *_: stop.set())
    posts = watch_feed(spark, input_dir)
    run_live(job, posts, checkpoint_dir, trigger_seconds=1, stop=stop)
    assert spark.streams.active == []
    assert not run_one_batch(job, posts, checkpoint_dir)
    assert collect_sorted_rows(job.read()) == [(1, "Arl", "AR", 1)]


def run_file_by_file(spark, job, minutes_per_file):
    """Replay one file of Arl posts per list of minute offsets and return the landing time."""
    start = awkward.START_TIME
    landed_at = awkward.START_TIME + timedelta(days=1)
    posts = [
        (
            file_id,
            minute,
            (start + timedelta(minutes=minute)).isoformat(),
            "u",
            "#arl",
            "AR",
        )
        for file_id, minutes in enumerate(minutes_per_file)
        for minute in minutes
    ]
    posts_df = make_df(spark, posts, "posts").withColumn("landed_at", lit(landed_at))
    with replay_rows(posts_df, col("file_id")) as replay:
        replay.run(job)
    return landed_at


def test_late_posts_are_quarantined_and_future_posts_do_not_advance_watermark(
    spark, teams, tmp_path
):
    job = WatermarkedCounts(teams, str(tmp_path))
    run_file_by_file(spark, job, [[0, 130, 5000], [69, 70], [1]])
    assert collect_sorted_rows(job.read_late_posts().select("file_id", "id")) == [
        (1, 69),
        (2, 1),
    ]
    assert [row[2:] for row in collect_sorted_rows(job.read())] == [
        (1, 1),
        (1, 1),
        (1, 0),
    ]


def test_watermark_aggregates_files_once_per_batch(spark, teams, tmp_path, monkeypatch):
    plans = []

    def cached_spy(df):
        plans.append(get_physical_plan(df.select("*")))
        return storage.cached(df)

    monkeypatch.setattr("fantally.streaming.file_order.cached", cached_spy)
    batches = [[0, 130], [69, 70]]
    run_file_by_file(spark, WatermarkedCounts(teams, str(tmp_path)), batches)
    assert "".join(plans).count("partial_max(posted_at") == len(batches)


def test_watermark_handles_nulls_duplicates_and_batches_without_mentions(
    spark, teams, tmp_path
):
    def make_timestamp(minute):
        return (awkward.START_TIME + timedelta(minutes=minute)).isoformat()

    posts = [
        (0, 1, make_timestamp(900), "u", None, None),
        (1, 1, make_timestamp(130), "u", "#arl", None),
        (1, 1, None, "u", "#arl", None),
        (2, 1, make_timestamp(900), "u", "", None),
        *[(3, None, make_timestamp(0), None, "late #arl", None)] * 2,
        (4, 1, make_timestamp(70), "", "#arl", None),
        (4, 1, make_timestamp(69), "", "#ARL", None),
    ]
    files = [(i, "any", awkward.START_TIME + timedelta(days=1 + i)) for i in range(5)]
    tables = make_df(spark, posts, "posts"), make_df(spark, files, "feed_files")
    job = WatermarkedCounts(teams, str(tmp_path))
    with replay_in_landing_order(*tables, portions=5) as replay:
        assert [row[2:] for row in collect_sorted_rows(replay.run(job))] == [
            (0, 2),
            (1, 1),
            (1, 0),
        ]
    late_posts = job.read_late_posts().select("file_id", "id", "user_name", "text")
    assert collect_sorted_rows(late_posts) == [
        *[(3, None, None, "late #arl")] * 2,
        (4, 1, "", "#ARL"),
    ]


def test_ledger_returns_ranking_as_of_any_file(spark, teams, tmp_path):
    job = MentionLedger(teams, str(tmp_path))
    landed_at = run_file_by_file(spark, job, [[0, 1], [2], [3, 4]])
    rankings = [
        collect_sorted_rows(job.ranking_after(landed_at, file_id))
        for file_id in (-1, 0, 1)
    ]
    assert rankings == [[], [(1, "Arl", "AR", 2)], [(1, "Arl", "AR", 3)]]


def land_feed_file(folder, name, landing_hour, post_minute, *tags):
    """Write a feed file whose modification time and post times are offset from ``START_TIME``."""
    posted_at = (awkward.START_TIME + timedelta(minutes=post_minute)).isoformat()
    Path(folder, name).write_text(
        "\n".join([HEADER, *(f"1,{posted_at},u,#{tag},AR" for tag in tags)])
    )
    landed_at = (awkward.START_TIME + timedelta(hours=landing_hour)).timestamp()
    os.utime(Path(folder, name), (landed_at, landed_at))


@pytest.mark.parametrize("job", [MentionLedger, LeaderChanges, WatermarkedCounts])
def test_batch_size_does_not_affect_results_when_landing_times_tie(
    spark, teams, folders, job
):
    input_dir, checkpoint_dir, output_dir = folders
    for i, (hour, tag) in enumerate(
        zip([9, 10, 10, 10, 10, 11, 11], ["arl", "kite"] * 4)
    ):
        land_feed_file(input_dir, f"a_{i}.csv", hour, 70 * i, *[tag] * 2**i)

    def run_job(files_per_batch, batches):
        stream_job = job(teams, f"{output_dir}{batches}")
        posts = watch_feed(spark, input_dir, files_per_batch)
        run_live(
            stream_job,
            posts,
            f"{checkpoint_dir}{batches}",
            trigger_seconds=0,
            max_batches=batches,
        )
        assert stream_job.read_out_of_order().isEmpty()
        return collect_sorted_rows(stream_job.read())

    assert (
        run_job(files_per_batch=1, batches=7)
        == run_job(files_per_batch=7, batches=1)
        != []
    )


def test_out_of_order_file_is_counted_and_reported(spark, teams, folders):
    input_dir, checkpoint_dir, output_dir = folders
    job = MentionLedger(teams, output_dir)
    posts = watch_feed(spark, input_dir)
    for hours in [2, 4], [1, 3]:
        for hour in hours:
            land_feed_file(input_dir, f"a_{hour}.csv", hour, 0, *["arl"] * hour)
        run_one_batch(job, posts, checkpoint_dir)
    assert collect_sorted_rows(job.read().select("mentions", "delta")) == [
        (2, 2),
        (3, 1),
        (6, 3),
        (10, 4),
    ]
    landed_at = awkward.START_TIME.replace(tzinfo=None) + timedelta(hours=1)
    assert collect_sorted_rows(job.read_out_of_order().select("landed_at")) == [
        (landed_at,)
    ]
