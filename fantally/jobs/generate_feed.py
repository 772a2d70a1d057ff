"""Write synthetic posts to a directory as timestamped CSV files."""

import math
import random
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_timestamp, least, lit

from fantally.jobs.console import non_negative
from fantally.sources import synthetic, tournament
from fantally.sources.feed_csv import export_feed

_MOST_POSTS_PER_FILE = 1_000_000


def add_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--outdir", required=True, help="the folder to deliver to")
    add(
        "--rows",
        type=non_negative,
        default=synthetic.POSTS_PER_FILE,
        help="posts (%(default)s)",
    )
    add(
        "--producer",
        default="synthetic",
        help="the start of the file names (%(default)s)",
    )
    add("--seed", type=int, help="makes the posts repeatable")
    add("--teams", help="a Parquet tag dictionary (the built-in one)")
    add("--templates", help="a Parquet table of stock phrases (the built-in ones)")


def run(spark: SparkSession, arguments: Namespace) -> None:
    file_count = max(1, math.ceil(arguments.rows / _MOST_POSTS_PER_FILE))
    files = spark.range(0, file_count, numPartitions=file_count).toDF("file_id")
    remaining_rows = arguments.rows - col("file_id") * _MOST_POSTS_PER_FILE
    posts = synthetic.generate_posts(
        files.withColumn("landed_at", current_timestamp()),
        tournament.teams(spark, arguments.teams),
        tournament.templates(spark, arguments.templates),
        random.getrandbits(63) if arguments.seed is None else arguments.seed,
        least(remaining_rows, lit(_MOST_POSTS_PER_FILE)),
    )
    output_dir = export_feed(posts, arguments.outdir, arguments.producer)
    print(f"Wrote {arguments.rows} posts to {output_dir}")
