"""The input tables. Each is a Parquet file or folder ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from fantally.sources import storage

SCHEMAS = {
    "posts": (
        "file_id bigint, id bigint, time_text string, user_name string, text string, country string"
    ),
    "feed_lines": "file_id bigint, line_no bigint, line string",
    "feed_files": "file_id bigint, file_name string, landed_at timestamp",
    "teams": "tag string, name string, code string",
    "mention_state": "team string, country string, mentions bigint",
    "watch_terms": "term_id bigint, term string, tag string",
    "post_templates": "template_id bigint, tone string, wording string",
    "tone_labels": "label_id bigint, text string, tone string",
    "essays": "essay_id bigint, folder string, saved_at timestamp, body string",
    "documents": "doc_id bigint, text string, lang string",
}

_ROW_GROUP_BYTES = 128 << 20
# Below this size, repartitioning a table is cheaper than checking whether it is needed.
_MIN_PROBE_BYTES = 16 << 20


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table using its declared schema. With ``missing_ok``, a missing one is empty."""
    path = _path(data_dir, name)
    if missing_ok and not storage.exists(spark, path):
        return empty_table(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of long texts with enough partitions to tokenize them in parallel."""
    return ensure_parallelism(read_table(spark, data_dir, name), _path(data_dir, name))


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path``, if needed, for CPU-intensive processing.

    A table with too few row groups to keep half the cores busy is hash-partitioned by its first
    column. Large tables are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = cores // 2
    size_bytes = storage.size_in_bytes(df.sparkSession, path)
    if size_bytes >= min_partitions * _ROW_GROUP_BYTES:
        return df
    if (
        size_bytes >= _MIN_PROBE_BYTES
        and _count_nonempty_partitions(df) >= min_partitions
    ):
        return df
    return df.repartition(cores, df.columns[0])


def _count_nonempty_partitions(df: DataFrame) -> int:
    return df.select(spark_partition_id()).distinct().count()


def create_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new input table with its declared schema and read it back. Fails if it exists."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(_path(data_dir, name))
    return read_table(df.sparkSession, data_dir, name)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    fields = StructType.fromDDL(schema)
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)
