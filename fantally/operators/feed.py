"""Raw feed maintenance: ingest, audit and compact the files delivered by producers.

``lines`` has ``(file_id, line_no, line)``; ``files`` has ``(file_id, file_name, landed_at)``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    regexp_extract,
    struct,
    to_json,
    unix_millis,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from fantally.functions.csv_fields import has_unbalanced_quotes, is_blank
from fantally.functions.posts import UNKNOWN
from fantally.functions.times import iso_utc, parse_instant, utc_day
from fantally.operators.joins import join_lookup, join_materialized
from fantally.operators.ordering import greatest_before, with_running_aggregate
from fantally.sources.feed_csv import HEADER, with_parsed_fields
from fantally.sources.storage import checkpoint

FILE_ORDER = ("landed_at", "file_id")
POST_CONTENT_COLUMNS = ("time_text", "user_name", "text", "country")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LEADING_ID_PATTERN = r'^("?)(\d{1,9})\1,'
_TIMESTAMPED_NAME_PATTERN = r"(?s)^(.+)_(\d{1,10})\.csv\z"


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and the first (header) line of each file."""
    return lines.filter((col("line_no") != 1) & ~is_blank("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a record, keeping the raw ``line`` only for malformed records."""
    records = with_parsed_fields(filter_record_lines(lines))
    return records.withColumn("line", when(col("problem").isNotNull(), col("line")))


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the raw lines of malformed records, with their source location and ``problem``."""
    return records.filter(col("problem").isNotNull()).drop("id", *POST_CONTENT_COLUMNS)


def with_landing_time(
    posts: DataFrame, files: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add the ``landed_at`` timestamp of each post's file.

    Posts with no match in ``files`` are dropped, or get a null if ``keep_unlisted`` is set.
    """
    how = "left" if keep_unlisted else "inner"
    return join_materialized(
        posts, files.select("file_id", "landed_at"), "file_id", how=how
    )


def normalize_times(posts: DataFrame) -> DataFrame:
    """Add ``posted_at``, ``epoch_ms`` and ``iso_utc``, all null if ``time_text`` fails to parse."""
    return posts.withColumn("posted_at", parse_instant("time_text")).withColumns(
        {"epoch_ms": unix_millis("posted_at"), "iso_utc": iso_utc("posted_at")}
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count blank or malformed lines and duplicate or missing IDs."""
    is_first = col("line_no") == 1
    line = col("line")
    is_data = ~is_first & ~is_blank(line)
    line_id = when(is_data, regexp_extract(line, _LEADING_ID_PATTERN, 2)).try_cast(
        "bigint"
    )
    per_id = lines.groupBy("file_id", line_id.alias("id")).agg(
        bool_or(is_first & line.isin(HEADER, _BYTE_ORDER_MARK + HEADER)).alias(
            "header_ok"
        ),
        count_if(is_data).alias("data_lines"),
        count_if(~is_first & is_blank(line)).alias("blank_lines"),
        count_if(is_data & has_unbalanced_quotes(line)).alias("odd_quote_lines"),
    )
    duplicate_count = when(col("id").isNotNull(), col("data_lines") - 1).otherwise(0)
    return per_id.groupBy("file_id").agg(
        bool_or("header_ok").alias("header_ok"),
        *(
            F.sum(name).alias(name)
            for name in ("data_lines", "blank_lines", "odd_quote_lines")
        ),
        F.sum(duplicate_count).alias("repeated_ids"),
        (zeroifnull(F.max("id")) - count_if(col("id") > 0)).alias("missing_ids"),
    )


def _extract_producer() -> Column:
    """Extract ``producer`` from a timestamped ``file_name``, or ``--`` for other or null names."""
    producer = nullif(
        regexp_extract("file_name", _TIMESTAMPED_NAME_PATTERN, 1), lit("")
    )
    return coalesce(producer, lit(UNKNOWN)).alias("producer")


def rejects_per_producer(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count rejected ``lines`` and affected ``files`` by producer and ``problem``.

    ``share`` is the fraction of all the producer's parsed records, including valid ones.
    """
    return (
        records.groupBy("file_id", "problem")
        .count()
        .join(files, "file_id", "left")
        .groupBy(_extract_producer(), "problem")
        .agg(F.sum("count").alias("lines"), count("*").alias("files"))
        .withColumn(
            "share", col("lines") / F.sum("lines").over(Window.partitionBy("producer"))
        )
        .filter(col("problem").isNotNull())
    )


def producer_health(files: DataFrame, posts: DataFrame) -> DataFrame:
    """Report each producer's volume, file name collisions, and longest delivery gap and delay.

    The producer and write time are parsed from names like ``<producer>_<Unix seconds>.csv``.
    """
    deliveries = files.select(
        "file_id",
        "file_name",
        _extract_producer(),
        regexp_extract("file_name", _TIMESTAMPED_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("stamp"),
        unix_seconds("landed_at").alias("landed"),
    )
    volume = (
        deliveries.join(posts.groupBy("file_id").count(), "file_id", "left")
        .groupBy("producer")
        .agg(
            count("*").alias("files"),
            (count("*") - count_distinct("file_name")).alias("name_clashes"),
            zeroifnull(F.sum("count")).alias("posts"),
            F.max(col("landed") - col("stamp")).alias("longest_delay_seconds"),
        )
    )
    delivery_counts = deliveries.groupBy("producer", "landed").count()
    gap = coalesce(col("landed") - col("previous"), when(col("count") > 1, 0))
    gaps = (
        with_running_aggregate(
            delivery_counts,
            "previous",
            greatest_before("landed"),
            ["landed"],
            ["producer"],
        )
        .groupBy("producer")
        .agg(F.max(gap).alias("longest_gap_seconds"))
    )
    return volume.join(gaps, "producer").select(
        "producer",
        "files",
        "name_clashes",
        "posts",
        "longest_gap_seconds",
        "longest_delay_seconds",
    )


def _first_arrival() -> Column:
    """Aggregate to the earliest file's ``landed_at`` and ``file_id``, ordering null times last."""
    return F.min(
        struct(col("landed_at").isNull().alias("unlisted"), "landed_at", "file_id")
    )


def find_duplicate_files(posts: DataFrame, files: DataFrame) -> DataFrame:
    """Return files with exactly the same records as an earlier file, given as ``original_file_id``.

    Each file is fingerprinted by the sum of its records' 64-bit hashes, which is order-independent
    and allows partial aggregation. Two sums with different seeds make collisions negligible.
    """
    record = to_json(struct("id", *POST_CONTENT_COLUMNS))
    checksums = [
        F.sum(xxhash64(lit(seed), "record").cast("decimal(20)")) for seed in (1, 2)
    ]
    fingerprints = checkpoint(
        posts.withColumn("record", record)
        .groupBy("file_id")
        .agg(count("*").alias("posts"), concat_ws(" ", *checksums).alias("content"))
        .join(files.select("file_id", "landed_at"), "file_id", "left")
    )
    duplicate_groups = (
        fingerprints.groupBy("content")
        .agg(
            _first_arrival()["file_id"].alias("original_file_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(fingerprints, duplicate_groups, "content", weight="copies")
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "original_file_id", "posts")
    )


def deduplicate_posts(posts: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate posts by content, adding a ``copies`` count and the first arrival's file and day."""
    return (
        with_landing_time(posts, files, keep_unlisted=True)
        # This is a sort-based aggregation. A leading hash key avoids comparing timestamp strings
        # that share a common prefix.
        .groupBy(xxhash64(*POST_CONTENT_COLUMNS), *POST_CONTENT_COLUMNS)
        .agg(_first_arrival().alias("first"), count("*").alias("copies"))
        .select(
            *POST_CONTENT_COLUMNS,
            col("first.file_id").alias("first_file_id"),
            utc_day("first.landed_at").alias("landed_day"),
            "copies",
        )
    )
