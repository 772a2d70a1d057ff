"""Plans that ingest, validate, compact and export the feed."""

from pyspark.sql import DataFrame, SparkSession

from fantally.operators import feed, recovery
from fantally.sources import feed_csv, synthetic
from fantally.sources.outputs import resolve_output_path, publish
from fantally.sources.tables import read_table, read_tables


def feed_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw lines as typed records, and copy malformed records to quarantine."""
    parsed = feed.parse_lines(read_table(spark, data_dir, "feed_lines"))
    records = publish(parsed, resolve_output_path(spark, output_dir, "records"))
    publish(
        feed.get_quarantined_records(records),
        resolve_output_path(spark, output_dir, "quarantine"),
    )
    return records.drop("line")


def feed_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    producer: str = "export",
) -> DataFrame:
    """Export the posts as feed CSV files and return the records read back by the feed reader."""
    feed_dir = resolve_output_path(spark, output_dir, "feed")
    exported = feed_csv.export_feed(
        read_table(spark, data_dir, "posts"), feed_dir, producer
    )
    return feed_csv.read_feed(spark, exported, id_type="bigint").select(
        *feed_csv.FIELDS
    )


def feed_record_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover posts the streaming reader misses: split lines, reordered columns or no header."""
    return recovery.recover_records(read_table(spark, data_dir, "feed_lines"))


def feed_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each post's time to a timestamp, epoch milliseconds and an ISO 8601 UTC string."""
    posts = read_table(spark, data_dir, "posts")
    return feed.normalize_times(posts.select("file_id", "id", "time_text"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header, quoting and IDs before downstream use."""
    return feed.audit_files(read_table(spark, data_dir, "feed_lines"))


def feed_producer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each producer's volume, file name collisions, and longest delivery gap and delay."""
    return feed.producer_health(*read_tables(spark, data_dir, "feed_files", "posts"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines by producer and error type, with their share of its records."""
    lines, files = read_tables(spark, data_dir, "feed_lines", "feed_files")
    return feed.rejects_per_producer(feed.parse_lines(lines), files)


def feed_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file deliveries, which the streaming ranking double-counts."""
    return feed.find_duplicate_files(
        *read_tables(spark, data_dir, "posts", "feed_files")
    )


def feed_redelivery_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate posts and publish them as evenly sized files partitioned by ``landed_day``."""
    deduplicated = feed.deduplicate_posts(
        *read_tables(spark, data_dir, "posts", "feed_files")
    )
    path = resolve_output_path(spark, output_dir, "post_archive")
    return publish(
        deduplicated.hint("rebalance", "landed_day"), path, partition_by=["landed_day"]
    )


def feed_synthetic(
    spark: SparkSession,
    data_dir: str,
    posts_per_file: int = synthetic.POSTS_PER_FILE,
    seed: int = 42,
) -> DataFrame:
    """Generate synthetic posts for each listed file, to load test with real arrival patterns."""
    files, teams, templates = read_tables(
        spark, data_dir, "feed_files", "teams", "post_templates"
    )
    # Repartition first for parallelism: the file listing is tiny compared with the generated feed.
    files = files.repartition(spark.sparkContext.defaultParallelism, "file_id")
    return synthetic.generate_posts(files, teams, templates, seed, posts_per_file)
