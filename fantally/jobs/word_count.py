"""Count the lines and words in text files and list the most frequent words."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from fantally.jobs.console import non_negative, print_report
from fantally.operators.reports import format_word_count_report
from fantally.operators.words import TOP_WORDS, summarize_lines
from fantally.sources.outputs import publish_report
from fantally.sources.storage import checkpoint
from fantally.sources.text_files import read_lines


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="a UTF-8 text file, or a folder of them")
    parser.add_argument(
        "--top",
        type=non_negative,
        default=TOP_WORDS,
        help="words to list (%(default)s)",
    )
    parser.add_argument("--output-dir", help="also publish the report here")


def run(spark: SparkSession, arguments: Namespace) -> None:
    summary = checkpoint(
        summarize_lines(read_lines(spark, arguments.path), arguments.top)
    )
    report = format_word_count_report(summary)
    if arguments.output_dir:
        publish_report(report, f"{arguments.output_dir}/word_count")
    print_report(f"Words and lines of {arguments.path}", report)
