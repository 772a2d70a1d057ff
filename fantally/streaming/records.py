"""Stateless streaming jobs that append records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fantally.models.text_classifier import TextClassifier
from fantally.operators.joins import join_materialized
from fantally.operators.rankings import explode_team_mentions
from fantally.operators.teams import with_first_team
from fantally.sources.outputs import LogTable, UpsertTable
from fantally.streaming.runner import StreamPipeline


class FeedArchive:
    """Appends every feed record to a table exactly once, along with its source file.

    If a ``files`` listing is given, file names are looked up there instead of read from the stream.
    """

    _SCHEMA = (
        "file_id bigint, source_file string, id int, time_text string, user_name string, "
        "text string, country string"
    )

    def __init__(self, spark: SparkSession, path: str, files: DataFrame | None = None):
        self._archive = LogTable(spark, path, self._SCHEMA)
        self._files = files

    def flow(self, posts: DataFrame) -> StreamPipeline:
        archive_columns = [
            name for name in posts.columns if name in self._archive.columns
        ]
        return StreamPipeline(posts.select(*archive_columns), self._append)

    def read(self) -> DataFrame:
        return self._archive.read_all()

    def _append(self, posts: DataFrame, batch: int) -> None:
        if self._files is not None:
            file_names = self._files.select(
                "file_id", col("file_name").alias("source_file")
            )
            posts = join_materialized(
                posts.drop("source_file"), file_names, "file_id", how="left"
            )
        self._archive.write(posts, batch)


class MentionRecords:
    """Appends one record for each team tagged in a post."""

    _SCHEMA = (
        "file_id bigint, id bigint, time_text string, user_name string, mention_no int, "
        "team string, team_code string, country string"
    )

    def __init__(self, teams: DataFrame, path: str):
        self._teams = teams
        self._records = LogTable(teams.sparkSession, path, self._SCHEMA)

    def flow(self, posts: DataFrame) -> StreamPipeline:
        records = explode_team_mentions(posts, self._teams).select(
            *self._records.columns
        )
        return StreamPipeline(records, self._records.write)

    def read(self) -> DataFrame:
        return self._records.read_all()


class ToneScoring:
    """Appends each mention with the tone predicted by a saved model, and counts tones per team."""

    _SCORED = (
        "file_id bigint, id bigint, text string, team string, predicted_tone string"
    )
    _COUNTS = "team string, predicted_tone string, mentions bigint"

    def __init__(self, teams: DataFrame, path: str, model_path: str):
        spark = teams.sparkSession
        self._teams = teams
        self._model = TextClassifier.load(spark, model_path)
        self._scored = LogTable(spark, f"{path}/scored", self._SCORED)
        self._counts = UpsertTable(
            spark, f"{path}/counts", self._COUNTS, {"mentions": F.sum}
        )

    def flow(self, posts: DataFrame) -> StreamPipeline:
        scored = self._model.predict(
            with_first_team(posts, self._teams), "predicted_tone"
        )
        return StreamPipeline(scored.select(*self._scored.columns), self._record)

    def read(self) -> DataFrame:
        return self._scored.read_all()

    def read_counts(self) -> DataFrame:
        """Return the running mention counts by team and tone."""
        return self._counts.read()

    def _record(self, scored: DataFrame, batch: int) -> None:
        by_tone = self._scored.write(scored, batch).groupBy("team", "predicted_tone")
        self._counts.upsert(by_tone.agg(count("*").alias("mentions")), batch)
