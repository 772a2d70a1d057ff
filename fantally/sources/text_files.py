"""Readers for UTF-8 text files. A path can be a file, a folder (read recursively) or a glob."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamReader

from fantally.sources import storage


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per ``line``. Large files are split across tasks."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_essays(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file as one ``essays`` row, keyed by a hash of its path."""
    return _read_whole_files(spark.read, path)


def watch_essays(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_essays`` that reads each new file under ``folder`` once."""
    return _read_whole_files(storage.file_stream_reader(spark, files_per_batch), folder)


def _read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("essay_id"),
        regexp_extract("_metadata.file_path", "(.*)/", 1).alias("folder"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("value").alias("body"),
    )
