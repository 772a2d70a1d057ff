"""Import directories of feed and text files into the Parquet tables used by the plans."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from fantally.sources import feed_csv, text_files, tournament
from fantally.sources.tables import create_table


def add_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "data_dir", help="the folder to create the tables in; it must not have them yet"
    )
    add("--feed", help="feed files, for posts, feed_lines and feed_files")
    add("--texts", help="text files, for essays")
    add("--teams", help="a Parquet tag dictionary (the built-in one)")
    add("--templates", help="a Parquet table of stock phrases (the built-in ones)")


def run(spark: SparkSession, arguments: Namespace) -> None:
    tables = {
        "teams": tournament.teams(spark, arguments.teams),
        "post_templates": tournament.templates(spark, arguments.templates),
    }
    if arguments.feed:
        tables["posts"] = feed_csv.read_feed(spark, arguments.feed, id_type="bigint")
        tables["feed_lines"] = feed_csv.read_feed_lines(spark, arguments.feed)
        tables["feed_files"] = feed_csv.list_feed_files(spark, arguments.feed)
    if arguments.texts:
        tables["essays"] = text_files.read_essays(spark, arguments.texts)
    for name, df in tables.items():
        print(f"{name}: {create_table(df, arguments.data_dir, name).count()} rows")
