"""Run a streaming job on a directory of feed files (text files for the 'words' job)."""

import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fantally.jobs.console import non_negative
from fantally.sources import tournament
from fantally.sources.feed_csv import watch_feed
from fantally.sources.text_files import watch_essays
from fantally.streaming.file_order import (
    LeaderChanges,
    MentionLedger,
    WatermarkedCounts,
)
from fantally.streaming.frequencies import FrequentHashtags, WordFrequency
from fantally.streaming.ranking import AuditedRanking, DeduplicatedCounts
from fantally.streaming.records import FeedArchive, MentionRecords, ToneScoring
from fantally.streaming.runner import StreamJob, default_checkpoint_dir, run_live
from fantally.streaming.windows import HourlyRanking, TrendingHashtags, UserSessions

_JOBS_ON_TEAMS = {
    "audited": AuditedRanking,
    "deduplicated": DeduplicatedCounts,
    "hourly": HourlyRanking,
    "leaders": LeaderChanges,
    "ledger": MentionLedger,
    "mentions": MentionRecords,
    "sessions": UserSessions,
    "watermarked": WatermarkedCounts,
}
_JOBS_WITHOUT_TEAMS = {
    "archive": FeedArchive,
    "frequent-hashtags": FrequentHashtags,
    "trending": TrendingHashtags,
    "words": WordFrequency,
}
JOB_NAMES = sorted([*_JOBS_ON_TEAMS, *_JOBS_WITHOUT_TEAMS, "tones"])


def add_stream_arguments(parser: ArgumentParser) -> None:
    """Add the options shared by all streaming commands."""
    add = parser.add_argument
    add("--watch-dir", required=True, help="the folder in which feed files land")
    add("--checkpoint-dir", help="where progress is saved (under spark.checkpoint.dir)")
    add("--output-dir", help="where results are published (beside the checkpoint)")
    add("--teams", help="a Parquet tag dictionary (the built-in one)")
    add(
        "--trigger-seconds",
        type=non_negative,
        default=10,
        help="time between batches (10)",
    )
    add(
        "--max-batches",
        type=non_negative,
        default=0,
        help="stop after so many (0: never)",
    )
    add("--files-per-batch", type=non_negative, default=1, help="0 for no limit (1)")


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("--model", help="the published tone model, which 'tones' needs")
    parser.add_argument(
        "--show", type=non_negative, default=0, help="rows to print at the end (0)"
    )
    add_stream_arguments(parser)


def run(spark: SparkSession, arguments: Namespace) -> None:
    def make_job(teams: DataFrame, path: str) -> StreamJob:
        if arguments.job in _JOBS_ON_TEAMS:
            return _JOBS_ON_TEAMS[arguments.job](teams, path)
        if arguments.job in _JOBS_WITHOUT_TEAMS:
            return _JOBS_WITHOUT_TEAMS[arguments.job](spark, path)
        if not arguments.model:
            raise SystemExit("the job 'tones' needs --model")
        return ToneScoring(teams, path, arguments.model)

    job = run_stream_job(spark, arguments, arguments.job, make_job)
    if arguments.show:
        job.read().show(arguments.show, truncate=60)


def run_stream_job(
    spark: SparkSession,
    arguments: Namespace,
    name: str,
    make_job: Callable[[DataFrame, str], StreamJob],
) -> StreamJob:
    """Run the job from ``make_job(teams, output_dir)`` until the batch limit or a stop signal."""
    configured_dir = arguments.checkpoint_dir and arguments.checkpoint_dir.rstrip("/")
    checkpoint_dir = configured_dir or default_checkpoint_dir(
        spark, name, arguments.watch_dir
    )
    output_dir = arguments.output_dir or f"{checkpoint_dir}-output"
    job = make_job(tournament.teams(spark, arguments.teams), output_dir)
    read_stream = watch_essays if isinstance(job, WordFrequency) else watch_feed
    stream_df = read_stream(spark, arguments.watch_dir, arguments.files_per_batch)
    with _stop_on_signal() as stop_event:
        print(f"Watching {arguments.watch_dir} every {arguments.trigger_seconds} s")
        print(f"Checkpoint: {checkpoint_dir}\nOutput: {output_dir}", flush=True)
        run_live(
            job,
            stream_df,
            checkpoint_dir,
            arguments.trigger_seconds,
            arguments.max_batches,
            stop_event,
        )
    return job


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Request a graceful stop on SIGINT or SIGTERM so PySpark doesn't abort the running batch."""
    stop_event = threading.Event()

    def request_stop(*_) -> None:
        # Set the event from another thread, since the interrupted thread may hold its lock.
        threading.Thread(target=stop_event.set).start()

    old_handlers = {
        sig: signal.signal(sig, request_stop) for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
