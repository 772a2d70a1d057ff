"""Approximate distinct counts, frequent items and quantiles using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    unix_micros,
    when,
    zeroifnull,
)

from fantally.functions import text as T
from fantally.functions.posts import user_name_or_null
from fantally.functions.times import MILLISECOND, floor_div, utc_day
from fantally.operators.feed import with_landing_time
from fantally.operators.rows import with_post_time

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_MERGE_PARTITIONS = 512


def _build_hll_sketch(value: Column | str) -> Column:
    return hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def estimate_vocabulary_size(essays: DataFrame) -> DataFrame:
    """Count ``words`` exactly and estimate ``distinct_words``, per folder and overall."""
    folder_sketches = (
        essays.select("folder", explode(T.words("body")).alias("word"))
        .groupBy("folder")
        .agg(count("*").alias("words"), _build_hll_sketch("word"))
    )
    per_folder = folder_sketches.select(
        lit("folder"), "folder", "words", hll_sketch_estimate("sketch")
    )
    total = folder_sketches.agg(
        lit("total"),
        lit(None),
        zeroifnull(F.sum("words")),
        _estimate_distinct("sketch"),
    )
    return per_folder.union(total).toDF("level", "folder", "words", "distinct_words")


def _max_items_tracked(inverse_support: int) -> int:
    """Return a sketch capacity that keeps the count error below ``total / inverse_support / 4``."""
    return 11 * inverse_support


def build_frequent_items_sketch(
    items: DataFrame, column: str, inverse_support: int, *keys: Column
) -> DataFrame:
    """Compute a column's exact ``total`` and frequent-items ``sketch``. Supports streaming."""
    sketch = call_function(
        "approx_top_k_accumulate", column, lit(_max_items_tracked(inverse_support))
    )
    return items.groupBy(*keys).agg(count("*").alias("total"), sketch.alias("sketch"))


def extract_frequent_items(summary: DataFrame, inverse_support: int) -> DataFrame:
    """Return ``(item, estimate, total)`` for items with a share of ``1 / inverse_support`` or more.

    Items below half that share are never returned. The cutoff is midway between the two bounds.
    """
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(2 * inverse_support)
    )
    estimates = summary.select(inline(top_items), "total").toDF(
        "item", "estimate", "total"
    )
    return estimates.filter(col("estimate") >= 0.75 * col("total") / inverse_support)


def estimate_frequent_words(
    texts: DataFrame, column: str, inverse_support: int = 1000
) -> DataFrame:
    """Find words with a share of ``1 / inverse_support`` or more, without exact per-word counts."""
    words = texts.select(explode(T.words(column)).alias("word"))
    # Merge sketches in two stages so that no task receives one from every input split.
    words = words.withColumn("merger", spark_partition_id() % _MERGE_PARTITIONS)
    merged = call_function(
        "approx_top_k_combine", "sketch", lit(_max_items_tracked(inverse_support))
    )
    summary = (
        build_frequent_items_sketch(words, "word", inverse_support, col("merger"))
        .groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), merged.alias("sketch"))
    )
    return extract_frequent_items(summary, inverse_support).toDF(
        "word", "estimate", "total_words"
    )


def build_daily_audience_sketches(mentions: DataFrame) -> DataFrame:
    """Count ``mentions`` and build an HLL ``sketch`` of users per team and UTC day."""
    return (
        with_post_time(mentions)
        .groupBy("team", utc_day("posted_at").alias("day"))
        .agg(
            count("*").alias("mentions"),
            _build_hll_sketch(user_name_or_null("user_name")),
        )
    )


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each team's distinct ``users`` across the given daily audience sketches."""
    return daily_sketches.groupBy("team").agg(
        F.sum("mentions").alias("mentions"), _estimate_distinct("sketch").alias("users")
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users for each team and day in the input."""
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("team", date_add("day", "age").alias("day"))
        .agg(
            F.sum(when(is_current_day, col("mentions"))).alias("mentions"),
            _estimate_distinct(when(is_current_day, col("sketch"))).alias("day_users"),
            _estimate_distinct("sketch").alias("week_users"),
        )
        .filter(col("mentions").isNotNull())
    )


def estimate_delay_quantiles(posts: DataFrame, files: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from posting to file landing, per landing day."""
    percentiles = (50, 90, 99)
    delay_ms = floor_div(
        unix_micros("landed_at") - unix_micros("posted_at"), MILLISECOND
    )
    quantiles = percentile_approx(
        delay_ms, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_post_time(with_landing_time(posts, files))
        .groupBy(utc_day("landed_at").alias("day"))
        .agg(
            count("*").alias("posts"),
            *(
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
