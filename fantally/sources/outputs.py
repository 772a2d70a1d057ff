"""Versioned output tables that can be safely replaced by a rerun or a retried micro-batch.

Nothing is overwritten in place. Each write goes to the next version folder (``v000001``, ...) and
reads resolve to the latest complete version. Readers therefore never see partial writes, a failed
rerun leaves the previous version intact, and a job can read the table it is replacing. Concurrent
writers are not supported. Expiring old versions is left to the storage retention policy.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from fantally.sources import storage
from fantally.sources.tables import empty_table


def _list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{prefix}(\d+)", name)
        for name in storage.list_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def _next_version_path(spark: SparkSession, path: str) -> str:
    return f"{path}/v{max(_list_numeric_suffixes(spark, path, 'v'), default=0) + 1:06d}"


def _save_version(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    version_path = _next_version_path(spark, path)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        version_path
    )
    return version_path


def _current_version_path(spark: SparkSession, path: str) -> str | None:
    for version in reversed(_list_numeric_suffixes(spark, path, "v")):
        version_path = f"{path}/v{version:06d}"
        if storage.exists(spark, f"{version_path}/_SUCCESS"):
            return version_path
    return None


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or a new shared temp path if unset."""
    return f"{output_dir}/{name}" if output_dir else storage.new_temp_path(spark, name)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and read it back."""
    spark = df.sparkSession
    version_path = _save_version(
        spark, df.write.format("parquet").partitionBy(*partition_by), path
    )
    return spark.read.schema(df.schema).parquet(version_path).select(*df.columns)


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest complete version under ``path``."""
    version_path = _current_version_path(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return version_path


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    return spark.read.parquet(get_published_folder(spark, path))


def publish_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a Spark ML model as the next version under ``path``."""
    version_path = _next_version_path(spark, path)
    model.save(version_path)
    storage.make_empty_file(spark, f"{version_path}/_SUCCESS")


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Publish ``(line_no, line)`` as text files whose names sort in line order."""
    report = storage.checkpoint(report)
    sorted_lines = report.orderBy("line_no").select("line")
    _save_version(report.sparkSession, sorted_lines.write.format("text"), path)
    return report


class BatchTable:
    """A table published by batch id. Rewriting the last batch replaces its rows.

    A streaming table is tied to its checkpoint: a new checkpoint restarts at batch 0 and requires
    a new table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._empty = empty_table(spark, schema)
        self.columns = self._empty.columns

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Publish the rows of one batch and read them back."""
        if self._version(batch_id + 1):
            raise FileExistsError(
                f"{self._path} is past batch {batch_id}: it belongs to another run"
            )
        typed_cols = [
            col(field.name).cast(field.dataType) for field in self._empty.schema
        ]
        return publish(df.select(*typed_cols), self._folder(batch_id))

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest complete batch id, optionally limited to ids below ``before``."""
        for batch_id in reversed(
            _list_numeric_suffixes(self._spark, self._path, "batch-")
        ):
            if (before is None or batch_id < before) and self._version(batch_id):
                return batch_id
        return None

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, which must all be complete."""
        return self._read_folders([self._folder(batch_id) for batch_id in batch_ids])

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the last complete batch, or return an empty DataFrame if there is none."""
        last_id = self.last_batch(before)
        return self.read([] if last_id is None else [last_id])

    def read_previous(self, batch_id: int) -> DataFrame:
        """Read the snapshot written by the batch before ``batch_id``. Empty for batch 0."""
        return self.read([batch_id - 1] if batch_id else [])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._empty
        version_paths = [
            get_published_folder(self._spark, folder) for folder in folders
        ]
        return self._spark.read.schema(self._empty.schema).parquet(*version_paths)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch-{batch_id:09d}"

    def _version(self, batch_id: int) -> str | None:
        return _current_version_path(self._spark, self._folder(batch_id))


class LogTable(BatchTable):
    """A log of a stream's consecutive batches, starting at 0, that is read as one table.

    Every ``FAN_IN`` completed batches are compacted into a segment, and every ``FAN_IN`` segments
    into a larger one, so reading a million batches opens fewer than a hundred folders.
    """

    FAN_IN = 16

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        span = self.FAN_IN
        while batch_id and batch_id % span == 0:
            step = span // self.FAN_IN
            paths = [
                self._segment(start, step)
                for start in range(batch_id - span, batch_id, step)
            ]
            publish(self._read_folders(paths), self._segment(batch_id - span, span))
            span *= self.FAN_IN
        return super().write(df, batch_id)

    def read_all(self) -> DataFrame:
        """Read all batches from 0 through the last complete one."""
        last_id = self.last_batch()
        folders = [] if last_id is None else [self._folder(last_id)]
        end = last_id or 0
        span = 1
        while end:
            if end % (span * self.FAN_IN):
                end -= span
                folders.append(self._segment(end, span))
            else:
                span *= self.FAN_IN
        return self._read_folders(folders)

    def _segment(self, start: int, span: int) -> str:
        if span == 1:
            return self._folder(start)
        return f"{self._path}/segments/{start:09d}-{start + span - 1:09d}"


class UpsertTable:
    """A merge-on-read table with one row per key. Each micro-batch writes only its changed rows.

    ``merge`` maps each non-key column to the aggregate that combines its values across batches:
    ``max`` for a cumulative total, ``sum`` for an increment. Every ``COMPACT_EVERY`` batches the
    writer compacts the table into a full snapshot, so a read never opens more batches than that.
    """

    COMPACT_EVERY = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Mapping[str, Callable[[str], Column]],
    ):
        self._batches = BatchTable(spark, path, schema)
        self._merge = merge

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the changes of one batch. Reapplying the same batch is idempotent."""
        if batch_id and batch_id % self.COMPACT_EVERY == 0:
            existing = self._since_compaction(batch_id - 1)
            changes = self._merged(
                existing.unionByName(changes.select(*existing.columns))
            )
        self._batches.write(changes, batch_id)

    def last_batch(self) -> int | None:
        """Return the latest complete batch id."""
        return self._batches.last_batch()

    def read(self, pending: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last complete batch, merging in any ``pending`` changes."""
        last_id = self.last_batch()
        df = (
            self._batches.read([])
            if last_id is None
            else self._since_compaction(last_id)
        )
        return self._merged(df if pending is None else df.unionByName(pending))

    def _since_compaction(self, last_id: int) -> DataFrame:
        return self._batches.read(
            range(last_id - last_id % self.COMPACT_EVERY, last_id + 1)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in self._merge]
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in self._merge.items()]
        return df.groupBy(*keys).agg(*agg_exprs)
