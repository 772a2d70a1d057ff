"""Ingest raw CSV files into typed records, a quarantine table and a per-file audit table."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from fantally.operators import feed
from fantally.sources.feed_csv import read_feed_lines
from fantally.sources.outputs import publish
from fantally.sources.storage import checkpoint


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="a feed file, or a folder of them")
    parser.add_argument("output_dir", help="where the three tables are published")


def run(spark: SparkSession, arguments: Namespace) -> None:
    lines = checkpoint(read_feed_lines(spark, arguments.path))
    files = lines.select("file_id", "source_file").distinct()
    records = publish(feed.parse_lines(lines), f"{arguments.output_dir}/records")
    quarantined = publish(
        feed.get_quarantined_records(records), f"{arguments.output_dir}/quarantine"
    )
    audit = publish(
        files.join(feed.audit_files(lines), "file_id"), f"{arguments.output_dir}/audit"
    )
    print(
        f"{audit.count()} files, {records.count()} records, {quarantined.count()} in quarantine"
    )
