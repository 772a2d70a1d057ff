"""Plans that replay historical data through a streaming job and return its final result.

The data is split into ``portions`` micro-batches. Set it high enough to keep each batch manageable.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from fantally.models.text_classifier import TextClassifier
from fantally.operators.feed import POST_CONTENT_COLUMNS
from fantally.sources.outputs import resolve_output_path
from fantally.sources.tables import read_table, read_tables, read_texts
from fantally.streaming.file_order import (
    LeaderChanges,
    MentionLedger,
    WatermarkedCounts,
)
from fantally.streaming.frequencies import FrequentHashtags, WordFrequency
from fantally.streaming.ranking import AuditedRanking, DeduplicatedCounts, LiveRanking
from fantally.streaming.records import FeedArchive, MentionRecords, ToneScoring
from fantally.streaming.replay import (
    split_by_hash,
    replay_deliveries,
    replay_feed,
    replay_in_landing_order,
    replay_rows,
)
from fantally.streaming.runner import StreamJob, run_one_batch
from fantally.streaming.windows import HourlyRanking, TrendingHashtags, UserSessions

PORTIONS = 3


def _teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def _run_replay_by_file_hash(
    spark: SparkSession, data_dir: str, job: StreamJob, portions: int, *columns: str
) -> DataFrame:
    posts = read_table(spark, data_dir, "posts").select("file_id", *columns)
    with replay_rows(posts, split_by_hash("file_id", portions)) as replay:
        return replay.run(job)


def _run_replay_in_landing_order(
    spark: SparkSession, data_dir: str, job: StreamJob, portions: int, *columns: str
) -> DataFrame:
    posts, files = read_tables(spark, data_dir, "posts", "feed_files")
    with replay_in_landing_order(
        posts.select("file_id", *columns), files, portions
    ) as replay:
        return replay.run(job)


def live_mention_ranking_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Maintain a cumulative mention ranking by team and country as raw CSV files arrive."""
    job = LiveRanking(
        _teams(spark, data_dir), resolve_output_path(spark, output_dir, "live_ranking")
    )
    with replay_feed(read_table(spark, data_dir, "feed_lines"), portions) as replay:
        return replay.run(job)


def live_mention_ranking_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Simulate an outage: stop the live ranking after one batch, then resume with a backlog."""
    posts, teams = read_tables(spark, data_dir, "posts", "teams")
    path = resolve_output_path(spark, output_dir, "restarted_ranking")
    posts = posts.select("file_id", "text", "country")
    with replay_rows(posts, split_by_hash("file_id", portions)) as replay:
        replay.land_next()
        run_one_batch(LiveRanking(teams, path), replay.stream, replay.checkpoint_dir)
        replay.land_next()
        return replay.run(LiveRanking(teams, path))


def live_feed_replay_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay posts as timestamped CSV files through the live ranking and log each file's batch.

    ``files_per_batch`` defaults to one fifth of the files, capped at 5,000. The job is stopped
    after its first batch and resumes from its default checkpoint.
    """

    def get_batch_size(file_count: int) -> int:
        return files_per_batch or min(math.ceil(file_count / 5), 5_000)

    posts, files, teams = read_tables(spark, data_dir, "posts", "feed_files", "teams")
    path = resolve_output_path(spark, output_dir, "audited_ranking")
    with replay_deliveries(posts, files, "audited", get_batch_size) as replay:
        replay.land_next()
        run_one_batch(AuditedRanking(teams, path), replay.stream, replay.checkpoint_dir)
        return replay.run(AuditedRanking(teams, path))


def stream_ranking_asof(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Replay files in arrival order and return the ranking snapshot published after each batch."""
    job = LiveRanking(
        _teams(spark, data_dir),
        resolve_output_path(spark, output_dir, "batch_rankings"),
    )
    _run_replay_in_landing_order(spark, data_dir, job, portions, "text", "country")
    return job.history()


def stream_feed_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Archive each raw CSV record exactly once, with its source file name from ``feed_files``."""
    lines, files = read_tables(spark, data_dir, "feed_lines", "feed_files")
    job = FeedArchive(
        spark, resolve_output_path(spark, output_dir, "feed_archive"), files
    )
    with replay_feed(lines, portions) as replay:
        return replay.run(job)


def stream_post_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Append one record for each team tagged in a post."""
    job = MentionRecords(
        _teams(spark, data_dir), resolve_output_path(spark, output_dir, "post_mentions")
    )
    return _run_replay_by_file_hash(
        spark, data_dir, job, portions, "id", *POST_CONTENT_COLUMNS
    )


def stream_mention_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Compute per-file mention counts and the running totals after each file."""
    job = MentionLedger(
        _teams(spark, data_dir),
        resolve_output_path(spark, output_dir, "mention_ledger"),
    )
    return _run_replay_in_landing_order(
        spark, data_dir, job, portions, "text", "country"
    )


def stream_leader_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Emit an alert whenever a file changes a country's most mentioned team."""
    job = LeaderChanges(
        _teams(spark, data_dir),
        resolve_output_path(spark, output_dir, "leader_changes"),
    )
    return _run_replay_in_landing_order(
        spark, data_dir, job, portions, "text", "country"
    )


def stream_watermarked_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Count on-time and late mentions per team and hour, using a one-hour watermark."""
    job = WatermarkedCounts(
        _teams(spark, data_dir), resolve_output_path(spark, output_dir, "watermarked")
    )
    return _run_replay_in_landing_order(
        spark, data_dir, job, portions, "id", "time_text", "user_name", "text"
    )


def stream_hourly_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Maintain a ranking per hourly event-time window, updating it when late posts arrive."""
    job = HourlyRanking(
        _teams(spark, data_dir), resolve_output_path(spark, output_dir, "hourly_counts")
    )
    return _run_replay_by_file_hash(
        spark, data_dir, job, portions, "time_text", "text", "country"
    )


def stream_trending_hashtags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Return the top 10 hashtags per one-hour window, sliding every 15 minutes."""
    job = TrendingHashtags(
        spark, resolve_output_path(spark, output_dir, "trending_hashtags")
    )
    return _run_replay_by_file_hash(spark, data_dir, job, portions, "time_text", "text")


def stream_deduplicated_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Count mentions by team and country, deduplicating redelivered posts."""
    path = resolve_output_path(spark, output_dir, "deduplicated_counts")
    job = DeduplicatedCounts(_teams(spark, data_dir), path)
    return _run_replay_by_file_hash(
        spark, data_dir, job, portions, *POST_CONTENT_COLUMNS
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Sessionize each user's mentions with a 30-minute inactivity gap."""
    job = UserSessions(
        _teams(spark, data_dir), resolve_output_path(spark, output_dir, "user_sessions")
    )
    return _run_replay_by_file_hash(
        spark, data_dir, job, portions, "time_text", "user_name", "text"
    )


def stream_approx_hashtag_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Track heavy-hitter hashtags (at least 0.5% of all uses) with fixed-size state."""
    job = FrequentHashtags(
        spark, resolve_output_path(spark, output_dir, "frequent_hashtags")
    )
    return _run_replay_by_file_hash(spark, data_dir, job, portions, "text")


def stream_tone_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Train a classifier on all labels, then predict the tone of each streamed mention."""
    path = resolve_output_path(spark, output_dir, "tone_scoring")
    labels = read_table(spark, data_dir, "tone_labels").dropna()
    TextClassifier.fit(labels, "tone").save(spark, f"{path}/model")
    job = ToneScoring(_teams(spark, data_dir), path, f"{path}/model")
    return _run_replay_by_file_hash(spark, data_dir, job, portions, "id", "text")


def stream_word_frequency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Update the word frequency table incrementally as essays arrive."""
    essays = read_texts(spark, data_dir, "essays")
    with replay_rows(essays, split_by_hash("essay_id", portions)) as replay:
        return replay.run(
            WordFrequency(spark, resolve_output_path(spark, output_dir, "live_words"))
        )
