"""Streaming jobs that compute results in file order, independent of micro-batch size.

Input posts have ``file_id`` and ``landed_at`` columns and arrive as whole files. Each batch starts
from the state snapshot written by the previous batch. The snapshot is unioned into the batch as
rows with null file columns, which sort first, so one running aggregate covers old and new data.

Spark delivers files by landing time, but breaks ties arbitrarily. The latest timestamp therefore
stays *open*: its results are provisional, and the next batch recomputes them together with its own
files. A file that sorts before an already finalized file cannot be processed in order. It is
counted on arrival and reported by ``read_out_of_order``.
"""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from fantally.functions.times import HOUR, period_number, utc_hour
from fantally.operators.feed import FILE_ORDER
from fantally.operators.joins import join_lookup
from fantally.operators.ordering import (
    RunningAggregate,
    greatest_before,
    least_before,
    running_sum,
    with_running_aggregate_by_period,
)
from fantally.operators.rankings import rank_counts
from fantally.operators.rows import with_post_time
from fantally.operators.teams import extract_team_mentions, with_first_team
from fantally.sources.outputs import BatchTable, LogTable, UpsertTable
from fantally.sources.storage import cached
from fantally.streaming.runner import StreamPipeline

_FILE_SCHEMA = "landed_at timestamp, file_id bigint"
_LAST_FINALIZED_SCHEMA = "last_settled array<bigint>"


def _file_position() -> Column:
    """Return the sort key of a row's file, or null for snapshot rows without a file."""
    return when(col("file_id").isNotNull(), array(unix_micros("landed_at"), "file_id"))


def _last_finalized_position(is_open: Column) -> Column:
    return F.max(when(~is_open, coalesce(_file_position(), "last_settled"))).alias(
        "last_settled"
    )


def _with_running_value_by_file(
    df: DataFrame, name: str, aggregate: RunningAggregate, *keys: str
) -> DataFrame:
    hour = period_number("landed_at", HOUR)
    return with_running_aggregate_by_period(
        df, {name: aggregate}, hour, FILE_ORDER, keys
    )


class _FileOrderedJob:
    """Base class for jobs that write a log in which rows at the open timestamp are provisional."""

    def __init__(self, teams: DataFrame, path: str, log_name: str, log_schema: str):
        spark = teams.sparkSession
        self._teams = teams
        self._log = LogTable(
            spark, f"{path}/{log_name}", f"{log_schema}, open_in_batch bigint"
        )
        self._out_of_order = BatchTable(spark, f"{path}/out_of_order", _FILE_SCHEMA)

    def read_out_of_order(self) -> DataFrame:
        """Return the files that arrived too late to be processed in order."""
        return self._out_of_order.read_last()

    def _find_open_instant(self, df: DataFrame, batch_id: int) -> Column:
        """Return a predicate for rows at the open timestamp, and record any out-of-order files."""
        bounds = df.agg(
            F.max("last_settled"), F.min(_file_position()), F.max(_file_position())
        )
        last_finalized, min_position, max_position = bounds.first()
        if last_finalized and min_position and min_position < last_finalized:
            late_files = (
                df.filter(_file_position() < lit(last_finalized))
                .select(*FILE_ORDER)
                .distinct()
            )
            known_late_files = self._out_of_order.read_last(before=batch_id)
            self._out_of_order.write(known_late_files.union(late_files), batch_id)
        return (
            unix_micros("landed_at").eqNullSafe(max_position[0])
            if max_position
            else lit(False)
        )

    def _append(self, df: DataFrame, is_open: Column, batch_id: int) -> None:
        self._log.write(
            df.withColumn("open_in_batch", when(is_open, batch_id)), batch_id
        )

    def _read_log(self) -> DataFrame:
        open_in_batch = col("open_in_batch")
        is_current = open_in_batch.isNull() | (open_in_batch == self._log.last_batch())
        return self._log.read_all().filter(is_current).drop("open_in_batch")


class _RunningCountsJob(_FileOrderedJob, ABC):
    """Base class for jobs that need running counts per team and country after each file."""

    _SNAPSHOT = f"{_FILE_SCHEMA}, team string, country string, delta bigint, {_LAST_FINALIZED_SCHEMA}"

    def __init__(self, teams: DataFrame, path: str, log_name: str, log_schema: str):
        super().__init__(teams, path, log_name, log_schema)
        self._totals = BatchTable(teams.sparkSession, f"{path}/totals", self._SNAPSHOT)

    def flow(self, posts: DataFrame) -> StreamPipeline:
        mentions = extract_team_mentions(posts, self._teams).select(
            *FILE_ORDER, "team", "country"
        )
        return StreamPipeline(mentions, self._count)

    def _count(self, mentions: DataFrame, batch_id: int) -> None:
        keys = ["team", "country"]
        deltas = mentions.groupBy(*FILE_ORDER, *keys).agg(count("*").alias("delta"))
        previous_totals = self._totals.read_previous(batch_id)
        with cached(
            deltas.unionByName(previous_totals, allowMissingColumns=True)
        ) as combined:
            is_open = self._find_open_instant(combined, batch_id)
            open_file_cols = [
                when(is_open, col(name)).alias(name) for name in FILE_ORDER
            ]
            agg_exprs = F.sum("delta").alias("delta"), _last_finalized_position(is_open)
            self._totals.write(
                combined.groupBy(*open_file_cols, *keys).agg(*agg_exprs), batch_id
            )
            counts = _with_running_value_by_file(
                combined, "mentions", running_sum("delta"), *keys
            )
            self._append(
                self._logged(counts).filter(col("file_id").isNotNull()),
                is_open,
                batch_id,
            )

    @abstractmethod
    def _logged(self, counts: DataFrame) -> DataFrame:
        """Return the rows to log, given the running counts after each file."""


class MentionLedger(_RunningCountsJob):
    """Records each file's mention delta and the resulting running total per team and country."""

    _SCHEMA = (
        f"{_FILE_SCHEMA}, team string, country string, delta bigint, mentions bigint"
    )

    def __init__(self, teams: DataFrame, path: str):
        super().__init__(teams, path, "ledger", self._SCHEMA)

    def read(self) -> DataFrame:
        return self._read_log().drop("landed_at")

    def ranking_after(self, landed_at: datetime, file_id: int) -> DataFrame:
        """Return the ranking as of the given file, inclusive."""
        landed_earlier = col("landed_at") < lit(landed_at)
        tied_up_to_file = (col("landed_at") == lit(landed_at)) & (
            col("file_id") <= file_id
        )
        grouped = (
            self._read_log()
            .filter(landed_earlier | tied_up_to_file)
            .groupBy("team", "country")
        )
        return rank_counts(grouped.agg(F.max("mentions").alias("mentions")))

    def _logged(self, counts: DataFrame) -> DataFrame:
        return counts


class LeaderChanges(_RunningCountsJob):
    """Records an alert whenever a file changes the most mentioned team in a country.

    Counts never decrease, so a country's leader is the team with the highest count seen so far.
    """

    _SCHEMA = "country string, file_id bigint, team string, mentions bigint, previous_team string"

    def __init__(self, teams: DataFrame, path: str):
        super().__init__(teams, path, "alerts", self._SCHEMA)

    def read(self) -> DataFrame:
        return self._read_log()

    def _logged(self, counts: DataFrame) -> DataFrame:
        rank_key = struct((-col("mentions")).alias("negated"), "team")
        best_per_file = counts.groupBy("country", *FILE_ORDER).agg(
            F.min(rank_key).alias("best")
        )
        best, leader = col("best"), col("leader")
        is_new_leader = leader.isNull() | (
            (best < leader) & (best["team"] != leader["team"])
        )
        alerts = _with_running_value_by_file(
            best_per_file, "leader", least_before("best"), "country"
        ).filter(is_new_leader)
        return alerts.withColumns(
            {
                "team": best["team"],
                "mentions": -best["negated"],
                "previous_team": leader["team"],
            }
        )


class WatermarkedCounts(_FileOrderedJob):
    """Computes watermarked hourly counts per team. Late posts are counted and stored separately.

    A post is late if it is more than ``allowed_delay`` microseconds older than the latest post in
    all earlier files. Spark's built-in watermark advances per batch and drops late data, so this
    job tracks its own in a table. Posts dated after their file landed are ignored and cannot
    advance the watermark.
    """

    _POST = ("id", "posted_at", "user_name", "text", "team")
    _SET_ASIDE = (
        f"{_FILE_SCHEMA}, id bigint, posted_at timestamp, user_name string, text string, team string, "
        "is_late boolean"
    )
    _COUNTS = "hour_start timestamp, team string, on_time bigint, late bigint"

    def __init__(self, teams: DataFrame, path: str, allowed_delay: int = HOUR):
        super().__init__(teams, path, "late_posts", self._SET_ASIDE)
        spark = teams.sparkSession
        self._allowed_delay = allowed_delay
        self._newest = BatchTable(
            spark, f"{path}/watermark", f"newest timestamp, {_LAST_FINALIZED_SCHEMA}"
        )
        merge_fns = {"on_time": F.sum, "late": F.sum}
        self._counts = UpsertTable(spark, f"{path}/counts", self._COUNTS, merge_fns)

    def flow(self, posts: DataFrame) -> StreamPipeline:
        valid_posts = with_post_time(with_first_team(posts, self._teams)).filter(
            "posted_at <= landed_at"
        )
        return StreamPipeline(valid_posts.select(*FILE_ORDER, *self._POST), self._count)

    def read(self) -> DataFrame:
        last_batch_id = self._counts.last_batch()
        provisional = self._open_posts(
            self._log.read([] if last_batch_id is None else [last_batch_id])
        )
        return self._counts.read(pending=self._per_hour(provisional))

    def read_late_posts(self) -> DataFrame:
        """Return the posts that were older than the watermark when they arrived."""
        return self._read_log().filter("is_late").select("file_id", *self._POST)

    def _count(self, new_posts: DataFrame, batch_id: int) -> None:
        provisional = self._open_posts(self._log.read_previous(batch_id)).select(
            *new_posts.columns
        )
        with cached(new_posts.union(provisional)) as posts, cached(
            self._files(posts, batch_id)
        ) as file_stats:
            is_open = self._find_open_instant(file_stats, batch_id)
            max_event_time = F.max(when(~is_open, col("newest"))).alias("newest")
            self._newest.write(
                file_stats.agg(max_event_time, _last_finalized_position(is_open)),
                batch_id,
            )
            should_log = is_open | col("is_late")
            payload_cols = {
                name: when(should_log, col(name)) for name in ("user_name", "text")
            }
            with cached(
                self._judged(posts, file_stats).withColumns(payload_cols)
            ) as flagged_posts:
                self._append(flagged_posts.filter(should_log), is_open, batch_id)
                self._counts.upsert(
                    self._per_hour(flagged_posts.filter(~is_open)), batch_id
                )

    def _files(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Return per-file statistics plus the snapshot row. The running maximum scans them twice."""
        return (
            posts.groupBy(*FILE_ORDER)
            .agg(F.max("posted_at").alias("newest"), count("*").alias("posts"))
            .unionByName(self._newest.read_previous(batch_id), allowMissingColumns=True)
        )

    def _judged(self, posts: DataFrame, file_stats: DataFrame) -> DataFrame:
        running_max = _with_running_value_by_file(
            file_stats, "newest_before", greatest_before("newest")
        )
        watermark_lookup = running_max.select("file_id", "posts", "newest_before")
        delay = zeroifnull(unix_micros("newest_before") - unix_micros("posted_at"))
        joined = join_lookup(posts, watermark_lookup, "file_id", weight="posts")
        return joined.select(
            *posts.columns, (delay > self._allowed_delay).alias("is_late")
        )

    @staticmethod
    def _open_posts(logged_posts: DataFrame) -> DataFrame:
        return logged_posts.filter(col("open_in_batch").isNotNull())

    @staticmethod
    def _per_hour(flagged_posts: DataFrame) -> DataFrame:
        return flagged_posts.groupBy(
            utc_hour("posted_at").alias("hour_start"), "team"
        ).agg(
            count_if(~col("is_late")).alias("on_time"),
            count_if("is_late").alias("late"),
        )
