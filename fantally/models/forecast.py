"""Forecast each team's mention count for the next hour from its count in the latest hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from fantally.functions.times import HOUR, period_number
from fantally.operators.timeline import count_mentions_per_file


def forecast_next_hour(mentions: DataFrame, files: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model to each team's hourly counts and forecast the next hour.

    The series runs from the first landing hour to the last. Hours with no mentions contribute
    nothing to the sums, so they are never generated. Sums use exact decimals, so large counts lose
    no precision and a series that cannot be fitted has a denominator of exactly zero. For such a
    series, ``intercept``, ``slope`` and ``forecast`` are null.
    """
    landing_hour = period_number("landed_at", HOUR)
    first_hour, last_hour = (
        files.agg(F.min(landing_hour), F.max(landing_hour)).fillna(0).first()
    )
    num_pairs = lit(last_hour - first_hour)

    hour = col("hour")
    count = col("count").cast("decimal(15)")
    previous_hour_window = (
        Window.partitionBy("team").orderBy("hour").rangeBetween(-1, -1)
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    sums = (
        count_mentions_per_file(mentions, files, "team")
        .groupBy("team", landing_hour.alias("hour"))
        .agg(F.sum("count").alias("count"))
        .withColumn("before", F.max(count).over(previous_hour_window))
        .groupBy("team")
        .agg(
            sum_if(count, hour < last_hour).alias("x"),
            sum_if(count, hour > first_hour).alias("y"),
            sum_if(count * count, hour < last_hour).alias("xx"),
            sum_if(count * col("before"), col("before").isNotNull()).alias("xy"),
            sum_if(count, hour == last_hour).alias("latest"),
        )
    )
    x, y = col("x"), col("y")
    covariance = (num_pairs * col("xy") - x * y).cast("double")
    slope = try_divide(covariance, (num_pairs * col("xx") - x * x).cast("double"))
    intercept = try_divide(y - slope * x, num_pairs)
    predicted = intercept + slope * col("latest")
    return sums.select(
        "team",
        intercept.alias("intercept"),
        slope.alias("slope"),
        when(predicted < 0, 0.0).otherwise(predicted).alias("forecast"),
    )
