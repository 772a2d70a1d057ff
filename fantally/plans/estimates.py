"""Approximate plans that use sketches and sampling to run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from fantally.operators import sketches
from fantally.operators.sampling import sample_per_group
from fantally.plans.mentions import post_first_mention
from fantally.sources.outputs import resolve_output_path, publish
from fantally.sources.tables import read_tables, read_texts


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per essay folder and overall, to within 5%."""
    return sketches.estimate_vocabulary_size(read_texts(spark, data_dir, "essays"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: words that account for at least 0.1% of the essay text."""
    return sketches.estimate_frequent_words(
        read_texts(spark, data_dir, "essays"), "body"
    )


def approx_team_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches and estimate each team's daily and trailing-week accounts within 5%."""
    daily_sketches = sketches.build_daily_audience_sketches(
        post_first_mention(spark, data_dir)
    )
    return sketches.estimate_weekly_reach(
        publish(daily_sketches, resolve_output_path(spark, output_dir, "audiences"))
    )


def approx_post_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of post arrival delay, for tuning watermarks and triggers."""
    return sketches.estimate_delay_quantiles(
        *read_tables(spark, data_dir, "posts", "feed_files")
    )


def post_sample_per_team(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a reproducible uniform sample of each team's posts for manual review or labelling."""
    mentions = post_first_mention(spark, data_dir).select(
        "team", "file_id", "id", "text"
    )
    sample = sample_per_group(mentions, "team", size, seed)
    return sample.withColumnRenamed("population", "mentions")
