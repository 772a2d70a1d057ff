"""Start and stop streaming jobs."""

import hashlib
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import StreamingQuery

from fantally.session import session_settings
from fantally.sources import storage

# RocksDB lets state exceed memory, and changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SINGLE_TRIGGER_INTERVAL = "36500 days"
_POLL_SECONDS = 0.05
_STREAM_LOGGER = "org.apache.spark.sql.execution.streaming"


class StreamPipeline(NamedTuple):
    """A job's transformed stream (``rows``), its ``foreachBatch`` writer and its output mode."""

    rows: DataFrame
    write: Callable[[DataFrame, int], object]
    output_mode: str = "append"


class StreamJob(Protocol):
    """A job that consumes a stream and writes its results to tables."""

    def flow(self, stream: DataFrame) -> StreamPipeline:
        """Build the job's pipeline on ``stream``."""

    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""


def default_checkpoint_dir(spark: SparkSession, job_name: str, watch_dir: str) -> str:
    """Return the default checkpoint location for a job and folder, stable across processes."""
    folder_hash = hashlib.sha256(
        storage.qualify_path(spark, watch_dir).encode()
    ).hexdigest()
    return f"{storage.shared_folder(spark)}/{job_name}-{folder_hash[:16]}"


def current_batch_id() -> Column:
    """Return the current micro-batch id, which Spark exposes to tasks but not to SQL."""

    def get_task_batch_id(rows: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(rows))

    return arrow_udf(get_task_batch_id, "bigint").asNondeterministic()(lit(True))


@contextmanager
def running(
    flow: StreamPipeline, checkpoint_dir: str, trigger: str = "0 seconds"
) -> Iterator[StreamingQuery]:
    """Start a query, or resume it from its checkpoint, and stop it when the context exits."""
    spark = flow.rows.sparkSession
    state_settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    writer = flow.rows.writeStream.outputMode(flow.output_mode).foreachBatch(flow.write)
    with session_settings(spark, state_settings):
        query = writer.trigger(processingTime=trigger).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        yield query
    finally:
        query.stop()


def run_live(
    job: StreamJob,
    stream: DataFrame,
    checkpoint_dir: str,
    trigger_seconds: float = 10,
    max_batches: int = 0,
    stop: threading.Event | None = None,
) -> None:
    """Run a job until ``stop`` is set or exactly ``max_batches`` have run (0 means no limit).

    Any batch in progress completes first. If the query fails, its exception is raised.
    """
    pipeline = job.flow(stream)
    trigger = f"{trigger_seconds} seconds"
    with (
        _BatchLimiter(
            pipeline.write, max_batches, stop or threading.Event()
        ) as limiter,
        running(
            pipeline._replace(write=limiter.write), checkpoint_dir, trigger
        ) as query,
    ):
        while not limiter.is_closed_and_quiet(query) and not query.awaitTermination(
            _POLL_SECONDS
        ):
            pass


class _BatchLimiter(ExitStack):
    """Accepts batches until the batch limit is reached or a stop is requested.

    With a backlog, the next batch starts before the query can be stopped. That batch is rejected
    before it writes anything, which terminates the query, and it is rerun on restart.
    """

    def __init__(self, write: Callable, max_batches: int, stop: threading.Event):
        super().__init__()
        self._write = write
        self._max_batches = max_batches
        self._stop = stop
        self._admitted, self._last_admitted = 0, None
        self._deciding = threading.Lock()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._deciding:
            if self._is_closed():
                self.enter_context(suppress(StreamingQueryException))
                self.enter_context(_suppress_stream_logging(batch_df.sparkSession))
                raise InterruptedError(f"batch {batch_id} is left for the next start")
            self._admitted, self._last_admitted = self._admitted + 1, batch_id
        self._write(batch_df, batch_id)

    def is_closed_and_quiet(self, query: StreamingQuery) -> bool:
        with self._deciding:
            last_batch_id = self._last_admitted
            is_done = self._is_closed() and (
                last_batch_id is None or _has_committed(query, last_batch_id)
            )
        return is_done and not query.status["isTriggerActive"]

    def _is_closed(self) -> bool:
        return self._stop.is_set() or 0 < self._max_batches <= self._admitted


@contextmanager
def _suppress_stream_logging(spark: SparkSession) -> Iterator[None]:
    """Prevent Spark from logging an intentional query termination as a failure."""
    log4j = spark._jvm.org.apache.logging.log4j
    original_level = log4j.LogManager.getLogger(_STREAM_LOGGER).getLevel()
    log4j.core.config.Configurator.setLevel(_STREAM_LOGGER, log4j.Level.OFF)
    try:
        yield
    finally:
        log4j.core.config.Configurator.setLevel(_STREAM_LOGGER, original_level)


def _has_committed(query: StreamingQuery, batch_id: int) -> bool:
    """Check if a batch has committed. Idle queries also report progress, with the next batch id."""
    progress = query.lastProgress
    return (
        bool(progress)
        and progress.batchId + ("addBatch" in progress.durationMs) > batch_id
    )


def run_one_batch(job: StreamJob, stream: DataFrame, checkpoint_dir: str) -> bool:
    """Run a single trigger without waiting for input, and return whether it found any."""
    with running(job.flow(stream), checkpoint_dir, _SINGLE_TRIGGER_INTERVAL) as query:
        while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
            pass
        return "addBatch" in query.lastProgress.durationMs
