"""Replay historical data through a streaming job, to rebuild its tables or test a change.

The stored rows are staged as files, partitioned by ``portion``. Portions are moved into a watched
folder one at a time, and each becomes one micro-batch, read by as many tasks as it needs.
A move is a folder rename, which must be atomic on the shared storage. Each portion is moved out
the same way after its batch, because the file source lists the whole folder on every trigger.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    pmod,
    regexp_extract,
    row_number,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from fantally.functions.times import floor_div
from fantally.operators.feed import FILE_ORDER
from fantally.operators.joins import join_materialized
from fantally.operators.ordering import with_rank
from fantally.session import (
    AQE_ENABLED,
    SHUFFLE_PARTITIONS,
    choose_partition_count,
    session_settings,
)
from fantally.sources import feed_csv, storage
from fantally.sources.task_files import write_text_files
from fantally.streaming.runner import StreamJob, default_checkpoint_dir, running

LINES_PER_FILE = 1_000_000
LEAST_BYTES_PER_TASK = 2 << 20
_MOST_BYTES_PER_TASK = 32 << 20
_MANY_SMALL_FILES = {
    # Up to this many paths, a listing job returning every file's status costs more than it saves.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # By default each file counts as at least 4 MB, so a task would get only a few small files.
    "spark.sql.files.openCostInBytes": "32k",
}


class Replay:
    """Holds the staged portions, the ``stream`` that reads them, and its checkpoint location."""

    def __init__(
        self, folder: str, stream: DataFrame, checkpoint_dir: str | None = None
    ):
        self.stream = stream
        self.checkpoint_dir = checkpoint_dir or f"{folder}/checkpoint"
        self._spark = stream.sparkSession
        self._folder = folder
        names = storage.list_names(self._spark, f"{folder}/waiting")
        self._waiting = sorted(int(name.split("=")[1]) for name in names if "=" in name)
        self._landed: list[str] = []
        self._committed: list[str] = []

    def land_next(self) -> bool:
        """Move the next portion into the watched folder. Return False if none remain."""
        if not self._waiting:
            return False
        name = f"portion={self._waiting.pop(0)}"
        self._move(name, "waiting", "landed")
        self._landed.append(name)
        return True

    def run(self, job: StreamJob) -> DataFrame:
        """Start or resume a job, process all remaining portions and return its result."""
        pipeline = job.flow(self.stream)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Moving a folder mid-listing fails the listing, so move only while a batch is running.
            while self._committed:
                self._move(self._committed.pop(), "landed", "read")
            pipeline.write(batch_df, batch_id)

        with running(
            pipeline._replace(write=write_batch), self.checkpoint_dir
        ) as query:
            self._catch_up(query)
            while self.land_next():
                self._catch_up(query)
        return job.read()

    def _catch_up(self, query: StreamingQuery) -> None:
        """Block until all landed portions are committed, so a restart will not reprocess them."""
        query.processAllAvailable()
        self._committed.extend(self._landed)
        self._landed.clear()

    def _move(self, name: str, source: str, target: str) -> None:
        paths = (f"{self._folder}/{subfolder}/{name}" for subfolder in (source, target))
        storage.move(self._spark, *paths)


@contextmanager
def _replay_folder(spark: SparkSession) -> Iterator[str]:
    with storage.temporary_folder(
        spark, storage.shared_folder(spark), "replay"
    ) as folder:
        storage.make_folder(spark, f"{folder}/landed")
        storage.make_folder(spark, f"{folder}/read")
        yield folder


def _tune_for_input_size(
    spark: SparkSession, folder: str, shares: int = 1
) -> AbstractContextManager[None]:
    """Set parallelism once from the known input size, and disable AQE.

    If more input means more batches rather than larger ones, each is sized as ``1 / shares`` of it.
    """
    input_bytes = storage.size_in_bytes(spark, folder)
    max_tasks = input_bytes // LEAST_BYTES_PER_TASK + 1
    num_tasks = str(
        min(
            choose_partition_count(
                spark, input_bytes // shares // _MOST_BYTES_PER_TASK
            ),
            max_tasks,
        )
    )
    listing_tasks_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    settings = {
        SHUFFLE_PARTITIONS: num_tasks,
        listing_tasks_key: num_tasks,
        AQE_ENABLED: "false",
    }
    return session_settings(spark, settings | _MANY_SMALL_FILES)


def split_by_hash(key: str, portions: int) -> Column:
    """Hash-partition rows into portions by ``key``, for jobs that do not depend on input order."""
    return pmod(xxhash64(key), lit(portions))


@contextmanager
def replay_rows(rows: DataFrame, portion: Column) -> Iterator[Replay]:
    """Replay a table. ``portion`` assigns each row an integer; lower values arrive first."""
    spark = rows.sparkSession
    with _replay_folder(spark) as folder:
        staged = rows.withColumn("portion", portion)
        staged.write.partitionBy("portion").parquet(f"{folder}/waiting")
        reader = storage.file_stream_reader(spark).schema(staged.drop("portion").schema)
        with _tune_for_input_size(spark, folder):
            yield Replay(folder, reader.parquet(f"{folder}/landed"))


def replay_in_landing_order(
    posts: DataFrame, files: DataFrame, portions: int
) -> AbstractContextManager[Replay]:
    """Replay the posts of the listed files with their ``landed_at``, earliest files first.

    Files are split evenly across portions.
    """
    portion = floor((col("rank") - 1) * portions / max(files.count(), 1)).alias(
        "portion"
    )
    file_portions = with_rank(files.select(*FILE_ORDER), FILE_ORDER).select(
        *FILE_ORDER, portion
    )
    return replay_rows(
        join_materialized(posts, file_portions, "file_id"), col("portion")
    )


@contextmanager
def replay_feed(lines: DataFrame, portions: int) -> Iterator[Replay]:
    """Rebuild CSV files from ``(file_id, line_no, line)`` and replay them through the live reader.

    Lines are written verbatim. Very long files are split into parts so no single task writes one.
    Continuation parts, and files whose line 1 was not stored, get the feed header prepended.
    """
    spark = lines.sparkSession
    line_no = col("line_no")
    file_window = Window.partitionBy("path").orderBy(line_no)
    needs_header = (row_number().over(file_window) == 1) & (line_no != 1)
    part = floor_div(line_no - 1, LINES_PER_FILE)
    path = _staged_path(split_by_hash("file_id", portions), lit("."), part, lit(".csv"))
    staged = lines.withColumn("path", path).withColumn(
        "line", concat_ws("\n", when(needs_header, feed_csv.HEADER), "line")
    )
    with _replay_folder(spark) as folder:
        write_text_files(
            staged.sortWithinPartitions("path", line_no), f"{folder}/waiting"
        )
        with _tune_for_input_size(spark, folder):
            yield Replay(folder, _read_staged_stream(spark, folder))


@contextmanager
def replay_deliveries(
    posts: DataFrame,
    files: DataFrame,
    job_name: str,
    files_per_batch: Callable[[int], int],
) -> Iterator[Replay]:
    """Replay the posts of each listed file as ``replay_<landed_at in Unix seconds>.csv``.

    ``files_per_batch`` maps the file count to the per-trigger file limit, and files land that many
    at a time, in order. Each gets its own folder, since names are not unique. The replay uses the
    default checkpoint location of the live job ``job_name``.
    """
    spark = posts.sparkSession
    non_empty_files = files.select(*FILE_ORDER).join(
        posts.groupBy("file_id").count(), "file_id"
    )
    ranked_files = with_rank(non_empty_files, FILE_ORDER)
    num_files = ranked_files.count()
    limit = max(files_per_batch(num_files), 1)
    name = feed_csv.format_feed_file_name(lit("replay"), unix_seconds("landed_at"))
    path = _staged_path(floor_div(col("rank") - 1, limit), lit("/"), name)
    staged = (
        join_materialized(posts, ranked_files, "file_id", weight="count")
        .repartition("file_id")
        .sortWithinPartitions("file_id", "id")
        .select(path.alias("path"), feed_csv.format_csv_line().alias("line"))
    )
    with _replay_folder(spark) as folder:
        write_text_files(staged, f"{folder}/waiting", feed_csv.HEADER)
        checkpoint_dir = default_checkpoint_dir(spark, job_name, f"{folder}/landed")
        with _tune_for_input_size(spark, folder, shares=max(num_files // limit, 1)):
            yield Replay(
                folder, _read_staged_stream(spark, folder, limit), checkpoint_dir
            )


def _staged_path(portion: Column, *ending: Column) -> Column:
    """Build a staging path that encodes a file's portion and id."""
    parts = [lit("portion="), portion, lit("/file"), col("file_id"), *ending]
    return concat(*(part.cast("string") for part in parts))


def _read_staged_stream(
    spark: SparkSession, folder: str, limit: int | None = None
) -> DataFrame:
    """Read staged files as the live feed, using the stored ``file_id`` instead of the path hash."""
    stored_id = regexp_extract(substring_index("file_path", "/file", -1), r"^-?\d+", 0)
    posts = feed_csv.watch_feed(spark, f"{folder}/landed", limit)
    return posts.withColumn("file_id", stored_id.cast("bigint"))
