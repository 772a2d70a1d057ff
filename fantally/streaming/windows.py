"""Event-time streaming jobs in which late posts update earlier results instead of being dropped.

Each is a stateful aggregation that upserts the rows a batch changed. Counts only increase, so the
maximum value for a key is also its latest.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, desc, unix_micros

from fantally.functions.times import MINUTE, period_number, utc_hour
from fantally.operators.hashtags import explode_hashtags
from fantally.operators.ordering import top
from fantally.operators.rankings import COUNTS_SCHEMA, rank_counts
from fantally.operators.rows import filter_known_users, with_post_time
from fantally.operators.teams import extract_team_mentions, with_first_team
from fantally.sources.outputs import UpsertTable
from fantally.streaming.runner import StreamPipeline


class HourlyRanking:
    """Ranks mention counts by team and country for each UTC hour."""

    def __init__(self, teams: DataFrame, path: str):
        self._teams = teams
        schema = f"hour_start timestamp, {COUNTS_SCHEMA}"
        self._counts = UpsertTable(
            teams.sparkSession, path, schema, {"mentions": F.max}
        )

    def flow(self, posts: DataFrame) -> StreamPipeline:
        counts = (
            with_post_time(extract_team_mentions(posts, self._teams))
            .groupBy(utc_hour("posted_at").alias("hour_start"), "team", "country")
            .agg(F.count("*").alias("mentions"))
        )
        return StreamPipeline(counts, self._counts.upsert, "update")

    def read(self) -> DataFrame:
        return rank_counts(self._counts.read(), ["hour_start"])


class TrendingHashtags:
    """Tracks the top N hashtags in one-hour windows that slide every 15 minutes.

    A hashtag in a window's top N was also in the top N of the last batch that updated it, so only
    the top N of each batch's updates need to be stored.
    """

    _SCHEMA = "window_start timestamp, hashtag string, posts bigint"

    def __init__(self, spark: SparkSession, path: str, count: int = 10):
        self._count = count
        self._contenders = UpsertTable(spark, path, self._SCHEMA, {"posts": F.max})

    def flow(self, posts: DataFrame) -> StreamPipeline:
        window = F.window("posted_at", "60 minutes", "15 minutes")
        counts = (
            explode_hashtags(with_post_time(posts))
            .groupBy(window["start"].alias("window_start"), "hashtag")
            .agg(F.count("*").alias("posts"))
        )
        return StreamPipeline(counts, self._store, "update")

    def read(self) -> DataFrame:
        return self._top(self._contenders.read())

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self._contenders.upsert(self._top(updates), batch_id)

    def _top(self, counts: DataFrame) -> DataFrame:
        return top(counts, self._count, [desc("posts"), "hashtag"], ["window_start"])


class UserSessions:
    """Sessionizes each user's mentions, with an inactivity gap of ``gap_micros`` microseconds.

    Keying state by user alone would send a very active user to a single task, so it is bucketed
    into time slots as long as the gap. A slot cannot span two sessions, so sessions are built by
    merging slots, and a user has at most one row per slot and team regardless of post volume.
    """

    _SCHEMA = (
        "user_name string, slot bigint, team string, first timestamp, last timestamp, "
        "mentions bigint"
    )

    def __init__(self, teams: DataFrame, path: str, gap_micros: int = 30 * MINUTE):
        self._teams = teams
        self._gap = gap_micros
        merge_aggs = {"first": F.min, "last": F.max, "mentions": F.max}
        self._slots = UpsertTable(teams.sparkSession, path, self._SCHEMA, merge_aggs)

    def flow(self, posts: DataFrame) -> StreamPipeline:
        slots = (
            with_post_time(with_first_team(filter_known_users(posts), self._teams))
            .groupBy(
                "user_name", period_number("posted_at", self._gap).alias("slot"), "team"
            )
            .agg(
                F.min("posted_at").alias("first"),
                F.max("posted_at").alias("last"),
                F.count("*").alias("mentions"),
            )
        )
        return StreamPipeline(slots, self._slots.upsert, "update")

    def read(self) -> DataFrame:
        user_window = Window.partitionBy("user_name").orderBy("first", "team")
        previous_end = F.max("last").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = unix_micros("first") - unix_micros(previous_end)
        return (
            self._slots.read()
            .withColumn("after_silence", idle_micros > self._gap)
            .withColumn("session", count_if("after_silence").over(user_window))
            .groupBy("user_name", "session")
            .agg(
                F.min("first").alias("session_start"),
                F.max("last").alias("session_end"),
                F.sum("mentions").alias("mentions"),
                count_distinct("team").alias("teams"),
            )
            .drop("session")
        )
