"""Shared storage utilities: Hadoop file system operations and durable intermediate results.

Intermediate results are written under ``spark.checkpoint.dir``, which is accessible from every
node, so they survive executor loss.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fantally.session import session_settings

SaveFn = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # A materialized iteration no longer needs its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: text sent to Python is copied several times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # Fetch all paths as one "{path,path}" string to avoid several Py4J calls per entry.
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    parent = paths[0].toString().rpartition("/")[0]
    return sorted(f",{joined_paths}".split(f",{parent}/")[1:])


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file in a folder once, regardless of its age.

    By default Spark would skip a file that is moved in with a modification time over a week old.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which is stable across restarts.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a folder in the
    warehouse directory.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/fantally-shared"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete only that folder on exit."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving their partitioning.

    Spark deletes the files once they are no longer referenced, regardless of session settings.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    checkpointed = rows.checkpoint()
    cleaner = sc._jsc.sc().cleaner()
    rdd = checkpointed._jdf.logicalPlan().rdd()
    if cleaner.isDefined():
        cleaner.get().registerRDDCheckpointDataForCleanup(rdd, rdd.id())
    return checkpointed


def materialize_iteration(rows: DataFrame, path: str) -> DataFrame:
    """Write one iteration's result to Parquet and read it back.

    This gives the optimizer accurate size statistics. A checkpoint would keep the size estimate,
    which iterative self-joins square on every iteration until planning takes longer than execution.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def saved_steps(spark: SparkSession, label: str) -> Iterator[SaveFn]:
    """Yield a function that calls ``materialize_iteration`` with a new temporary path each time.

    The tables are deleted on exit, so checkpoint any result that must outlive the context.
    """
    counter = itertools.count()
    with (
        temporary_folder(spark, shared_folder(spark), label) as folder,
        session_settings(spark, _STEP_SETTINGS),
    ):
        yield lambda rows: materialize_iteration(rows, f"{folder}/{next(counter)}")
