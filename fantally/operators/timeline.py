"""Mention time series. Window functions run on daily or hourly counts, never individual posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    timestamp_micros,
    when,
    zeroifnull,
)

from fantally.functions.times import HOUR, period_number, utc_day
from fantally.operators.rankings import rank_counts
from fantally.operators.rows import with_post_time


def compute_daily_standings(mentions: DataFrame) -> DataFrame:
    """Compute each team's mentions, share and rank per UTC day, plus its previous-day rank."""
    day_window = Window.partitionBy("day")
    team_window = Window.partitionBy("team").orderBy("day")
    rank = row_number().over(day_window.orderBy(desc("mentions"), "team"))
    has_previous_day = lag("day").over(team_window) == date_sub("day", 1)
    return (
        with_post_time(mentions)
        .groupBy(utc_day("posted_at").alias("day"), "team")
        .agg(count("*").alias("mentions"))
        .withColumn("share", col("mentions") / F.sum("mentions").over(day_window))
        .withColumn("rank", rank.cast("bigint"))
        .withColumn(
            "previous_rank", when(has_previous_day, lag("rank").over(team_window))
        )
    )


def detect_spikes(
    mentions: DataFrame,
    min_mentions: int = 10,
    factor: int = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours in which a team's mentions reach ``factor`` times its trailing hourly mean."""
    baseline_window = (
        Window.partitionBy("team").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    return (
        with_post_time(mentions)
        .groupBy("team", period_number("posted_at", HOUR).alias("hour"))
        .agg(count("*").alias("mentions"))
        .withColumn("before", zeroifnull(F.sum("mentions").over(baseline_window)))
        .filter(col("mentions") >= min_mentions)
        .filter(col("mentions") * baseline_hours >= col("before") * factor)
        .select(
            "team",
            timestamp_micros(col("hour") * HOUR).alias("hour_start"),
            "mentions",
            (col("before") / baseline_hours).alias("baseline"),
        )
    )


def count_mentions_per_file(
    mentions: DataFrame, files: DataFrame, *keys: str
) -> DataFrame:
    """Count mentions by file and ``keys``, then inner-join to ``files`` to add ``landed_at``.

    Aggregating before the join prevents large files from causing skew.
    """
    return mentions.groupBy("file_id", *keys).count().join(files, "file_id")


def compute_ranking_history(mentions: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the cumulative ranking at the end of each UTC day on which a file landed."""
    window = Window.partitionBy("team", "country").orderBy("changed")
    changes = (
        count_mentions_per_file(mentions, files, "team", "country")
        .groupBy("team", "country", utc_day("landed_at").alias("changed"))
        .agg(F.sum("count").alias("delta"))
        .withColumns(
            {
                "mentions": F.sum("delta").over(window),
                "next_change": lead("changed").over(window),
            }
        )
    )
    # Calendar days are few enough to fit in an array. Forward-fill each count to its next change.
    landing_days = files.agg(collect_set(utc_day("landed_at"))).scalar()
    effective_days = F.filter(
        "days",
        lambda day: (day >= col("changed"))
        & coalesce(day < col("next_change"), lit(True)),
    )
    daily_counts = (
        changes.withColumn("days", landing_days)
        .withColumn("day", explode(effective_days))
        .withColumn(
            "delta", when(col("day") == col("changed"), col("delta")).otherwise(0)
        )
    )
    return rank_counts(
        daily_counts.select("day", "team", "country", "delta", "mentions"), ["day"]
    )
