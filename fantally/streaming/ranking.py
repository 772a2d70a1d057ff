"""Cumulative mention counts over a stream of posts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from fantally.functions.posts import country_or_default
from fantally.operators.feed import POST_CONTENT_COLUMNS
from fantally.operators.rankings import (
    COUNTS_SCHEMA,
    count_mentions,
    merge_counts,
    rank_counts,
)
from fantally.operators.teams import extract_team_mentions, with_first_team
from fantally.session import AQE_ENABLED, session_settings
from fantally.sources.outputs import BatchTable, LogTable, UpsertTable
from fantally.sources.storage import cached
from fantally.streaming.runner import StreamPipeline, current_batch_id

_RANKING_SCHEMA = f"batch bigint, rank bigint, {COUNTS_SCHEMA}"


class LiveRanking:
    """Publishes the cumulative ranking by team and country after every batch.

    The counts live in Spark's checkpointed state store, so they survive restarts and the cost of a
    batch does not grow with the number of earlier ones. ``on_ranking`` is called with each ranking.
    """

    def __init__(
        self,
        teams: DataFrame,
        path: str,
        on_ranking: Callable[[DataFrame, int], None] | None = None,
    ):
        self._teams = teams
        self._rankings = LogTable(teams.sparkSession, path, _RANKING_SCHEMA)
        self._on_ranking = on_ranking

    def flow(self, posts: DataFrame) -> StreamPipeline:
        counts = count_mentions(extract_team_mentions(posts, self._teams))
        return StreamPipeline(counts, self._publish, "complete")

    def read(self) -> DataFrame:
        return self._rankings.read_last().drop("batch")

    def as_of(self, batch_id: int) -> DataFrame:
        """Return the ranking as of the end of the given batch."""
        return self._rankings.read_last(before=batch_id + 1).drop("batch")

    def history(self) -> DataFrame:
        """Return every ranking published so far, with its ``batch`` column."""
        return self._rankings.read_all()

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful queries. Re-enable it to size partitions to the counts.
        aqe_settings = session_settings(counts.sparkSession, {AQE_ENABLED: "true"})
        # Cache because ranking reads its input twice, and the state should be updated only once.
        with cached(counts), aqe_settings:
            ranked = rank_counts(counts).withColumn("batch", lit(batch_id))
            ranking = self._rankings.write(ranked, batch_id)
        if self._on_ranking:
            self._on_ranking(ranking, batch_id)


class AuditedRanking:
    """Publishes the cumulative ranking after every batch, and logs which batch processed each file.

    Each ranking builds on the previously published one, so the log and rankings stay consistent.
    """

    _LOG = (
        "file_id bigint, file_name string, batch_no bigint, posts bigint, mentions bigint, "
        "total_mentions bigint"
    )

    def __init__(self, teams: DataFrame, path: str):
        self._teams = teams
        self._rankings = BatchTable(
            teams.sparkSession, f"{path}/ranking", _RANKING_SCHEMA
        )
        self._files = LogTable(teams.sparkSession, f"{path}/files", self._LOG)

    def flow(self, posts: DataFrame) -> StreamPipeline:
        tagged = with_first_team(posts, self._teams, keep_untagged=True)
        file_name = col("source_file").alias("file_name")
        return StreamPipeline(
            tagged.select("file_id", file_name, "team", "country"), self._publish
        )

    def read(self) -> DataFrame:
        return self._files.read_all()

    def ranking_after(self, batch_id: int) -> DataFrame:
        """Return the ranking published after the given batch."""
        return self._rankings.read([batch_id]).drop("batch")

    def _publish(self, posts: DataFrame, batch_id: int) -> None:
        count_aggs = count("*").alias("posts"), count("team").alias("mentions")
        with cached(posts.groupBy(posts.columns).agg(*count_aggs)) as counts:
            totals = merge_counts(
                self._rankings.read_previous(batch_id), counts.filter("mentions > 0")
            )
            ranking = rank_counts(totals).withColumn("batch", lit(batch_id))
            total = self._rankings.write(ranking, batch_id).agg(
                zeroifnull(F.sum("mentions"))
            )
            file_counts = counts.groupBy("file_id", "file_name").agg(
                *(F.sum(name).alias(name) for name in ("posts", "mentions"))
            )
            audit_log = file_counts.withColumns(
                {"batch_no": lit(batch_id), "total_mentions": total.scalar()}
            )
            self._files.write(audit_log, batch_id)


class DeduplicatedCounts:
    """Counts mentions over deduplicated posts, no matter how often or how late duplicates arrive.

    The state stores a 32-byte digest of each post with the ids of the first and last batch that
    contained it; a post is new while the two are equal. Unlike ``dropDuplicates``, an aggregation
    combines duplicates before the shuffle, so a heavily repeated post does not cause skew.
    """

    def __init__(self, teams: DataFrame, path: str):
        self._teams = teams
        self._counts = UpsertTable(
            teams.sparkSession, path, COUNTS_SCHEMA, {"mentions": F.sum}
        )

    def flow(self, posts: DataFrame) -> StreamPipeline:
        digest = unhex(sha2(to_json(struct(*POST_CONTENT_COLUMNS)), 256))
        unique_posts = (
            with_first_team(posts, self._teams)
            .withColumns({"digest": digest, "batch": current_batch_id()})
            .groupBy("digest", "team", country_or_default("country").alias("country"))
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        )
        return StreamPipeline(unique_posts, self._add_new, "update")

    def read(self) -> DataFrame:
        return self._counts.read()

    def _add_new(self, unique_posts: DataFrame, batch_id: int) -> None:
        self._counts.upsert(count_mentions(unique_posts.filter("is_new")), batch_id)
