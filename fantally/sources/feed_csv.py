"""The feed's file format: UTF-8 CSV with a header line and one post per physical line."""

import re
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from fantally.functions.csv_fields import (
    unquote_field,
    has_unbalanced_quotes,
    is_blank,
    split_raw_fields,
    parse_integer,
    format_field,
)
from fantally.sources import storage
from fantally.sources.task_files import write_text_files

# The feed file header, and the column names its fields map to by position.
HEADER = "id,timestamp,user,text,country"
FIELDS = ("id", "time_text", "user_name", "text", "country")


def with_parsed_fields(lines: DataFrame, id_type: str = "int") -> DataFrame:
    """Parse each ``line`` into the five ``FIELDS``, recording the first error in ``problem``.

    No rows are dropped. Missing or empty fields and invalid ids become null, and extra fields are
    ignored.
    """
    field_cols = {
        name: unquote_field(get("_fields", i)) for i, name in enumerate(FIELDS)
    }
    parsed_id = parse_integer(col("id"), id_type)
    parse_error = (
        when(has_unbalanced_quotes("line"), "quote")
        .when(size("_fields") < len(FIELDS), "short")
        .when(size("_fields") > len(FIELDS), "long")
        .when(col("id").isNotNull() & parsed_id.isNull(), "bad_id")
    )
    return (
        lines.withColumn("_fields", explode(array(split_raw_fields("line"))))
        .withColumns(field_cols)
        .withColumns({"id": parsed_id, "problem": parse_error})
        .drop("_fields")
    )


def _file_metadata_columns() -> list[Column]:
    return [
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("source_file"),
        col("_metadata.file_modification_time").alias("landed_at"),
    ]


def _is_first_in_block(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first row that a task reads from each file block."""
    previous_id = None
    for batch in blocks:
        block_ids = batch.to_numpy()
        yield pa.array(
            np.r_[block_ids[0] != previous_id, block_ids[1:] != block_ids[:-1]]
        )
        previous_id = block_ids[-1]


def _read_posts(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], id_type: str
) -> DataFrame:
    """Read one post per line, skipping each file's first line and empty or space-only lines.

    Spark's CSV source treats the first non-blank line as the header and drops tab-only lines, and
    streams do not support row numbering. Headers are therefore detected by a small UDF that
    receives only one hash per row, so the line contents stay in the JVM.
    """
    lines = reader.text(path, recursiveFileLookup=True).select(
        *_file_metadata_columns(),
        "_metadata.file_path",
        "_metadata.file_block_start",
        "value",
    )
    first_in_block_udf = arrow_udf(_is_first_in_block, "boolean").asNondeterministic()
    block_start = col("file_block_start")
    is_header = first_in_block_udf(xxhash64("file_id", block_start)) & (
        block_start == 0
    )
    records = lines.withColumn("line", when(~is_header, col("value"))).filter(
        ~is_blank("line")
    )
    return with_parsed_fields(records, id_type).drop(
        "line", "value", "file_block_start"
    )


def read_feed(
    spark: SparkSession, path: str | list[str], id_type: str = "int"
) -> DataFrame:
    """Read posts from the feed files at ``path``, with each file's id, name and landing time."""
    return _read_posts(spark.read, path, id_type)


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_feed`` that reads each new file under ``folder`` once."""
    return _read_posts(
        storage.file_stream_reader(spark, files_per_batch), folder, "int"
    )


def list_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``(file_id, file_name, landed_at)`` for non-empty files without reading their data."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select(*_file_metadata_columns()).withColumnRenamed(
        "source_file", "file_name"
    )


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every physical ``line`` of the files at ``path``, with its source file and ``line_no``.

    Lines are numbered per file block and then offset, so large files are still read in parallel.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    block_offsets = (
        lines.groupBy("file_id", "block")
        .count()
        .select(
            "file_id",
            "block",
            (F.sum("count").over(file_window) - col("count")).alias("before"),
        )
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("read_order")
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .join(block_offsets, ["file_id", "block"])
        .withColumn("line_no", col("before") + row_number().over(block_window))
        .select("file_id", "source_file", "line_no", "line")
    )


def format_csv_line() -> Column:
    """Format a post's five ``FIELDS`` as one CSV line. Line breaks in values become spaces."""
    return concat_ws(",", *(format_field(col(name).cast("string")) for name in FIELDS))


def format_feed_file_name(producer: Column, epoch_seconds: Column) -> Column:
    """Build a feed file name: ``<producer>_<Unix seconds>.csv``."""
    return concat(producer, lit("_"), epoch_seconds.cast("string"), lit(".csv"))


def export_feed(posts: DataFrame, folder: str, producer: str) -> str:
    """Write posts as feed files to a new subfolder of ``folder`` and return its path.

    Partition 0 is written to ``<producer>_<Unix seconds>.csv``; other partitions use
    ``<producer>.<partition id>`` as the producer. The unique subfolder prevents collisions between
    runs in the same second. Files are staged in a hidden folder and renamed into place, so a
    stream sees the export atomically.
    """
    if not re.fullmatch(r"[^\W_][\w.-]*", producer):
        raise ValueError(f"{producer!r} cannot begin a visible file name")
    spark = posts.sparkSession
    epoch_seconds = int(time.time())
    partition_id = spark_partition_id()
    prefix = concat_ws(
        ".", lit(producer), when(partition_id > 0, partition_id.cast("string"))
    )
    lines = posts.select(
        format_feed_file_name(prefix, lit(epoch_seconds)), format_csv_line()
    )
    export_dir = f"{folder}/{producer}_{epoch_seconds}.{uuid.uuid4().hex[:12]}"
    with storage.temporary_folder(spark, folder, "_writing") as staging_dir:
        write_text_files(lines.toDF("path", "line"), f"{staging_dir}/files", HEADER)
        storage.move(spark, f"{staging_dir}/files", export_dir)
    return export_dir
