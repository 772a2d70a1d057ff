"""Maintain and print the cumulative ranking by team and country as CSV files arrive."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fantally.jobs.console import non_negative, print_report
from fantally.jobs.watch import add_stream_arguments, run_stream_job
from fantally.operators.reports import format_mention_table
from fantally.streaming.ranking import LiveRanking


def add_arguments(parser: ArgumentParser) -> None:
    add_stream_arguments(parser)
    parser.add_argument(
        "--top",
        type=non_negative,
        default=100,
        help="ranks to print; all are published (100)",
    )


def run(spark: SparkSession, arguments: Namespace) -> None:
    def print_ranking(ranking: DataFrame, batch_id: int) -> None:
        report = format_mention_table(ranking.filter(col("rank") <= arguments.top))
        print_report(f"Ranking after batch {batch_id}", report)
        if (num_ranks := ranking.count()) > arguments.top:
            print(
                f"These are the first {arguments.top} of {num_ranks:,} published ranks.",
                flush=True,
            )

    on_ranking = print_ranking if arguments.top else None
    run_stream_job(
        spark,
        arguments,
        "ranking",
        lambda teams, path: LiveRanking(teams, path, on_ranking),
    )
