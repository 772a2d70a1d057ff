"""Team audience metrics. The input may be skewed: one user can write a large share of all posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from fantally.functions.posts import user_name_or_null
from fantally.functions.times import HOUR, MINUTE, period_number, utc_day
from fantally.operators.ordering import top, with_rank
from fantally.operators.rows import filter_known_users, with_post_time
from fantally.operators.teams import with_tagged_teams


def top_users_per_team(mentions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's most active users, with their ``share`` of its total mentions."""
    counts = mentions.groupBy(
        "team", user_name_or_null("user_name").alias("user_name")
    ).agg(F.count("*").alias("mentions"))
    totals = counts.groupBy("team").agg(F.sum("mentions").alias("total"))
    # Rank anonymous posts last and filter them out afterwards, so both branches share one scan.
    is_anonymous = col("user_name").isNull()
    return (
        top(counts, top_n, [is_anonymous, desc("mentions"), "user_name"], ["team"])
        .filter(~is_anonymous)
        .join(totals, "team")
        .withColumn("share", col("mentions") / col("total"))
        .drop("total")
    )


def loyalty(mentions: DataFrame) -> DataFrame:
    """Return each user's ``favourite`` team, its mention share and the number of team ``switches``.

    Switches are first counted within each minute, which spreads a high-volume user across tasks.
    Switches between minutes are then derived from the aggregates per user, minute and team.
    """
    team, minute = col("team"), col("minute")
    minute_window = Window.partitionBy("user_name", minute).orderBy("posted_at", team)
    per_minute = (
        with_post_time(filter_known_users(mentions))
        .withColumn("minute", period_number("posted_at", MINUTE))
        .withColumn("switched", lag(team).over(minute_window) != team)
        .groupBy("user_name", minute, team)
        .agg(
            F.count("*").alias("posts"),
            count_if("switched").alias("arrivals"),
            F.min("posted_at").alias("first"),
            F.max("posted_at").alias("last"),
        )
    )
    user_window = Window.partitionBy("user_name").orderBy("first", team)
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_minute = lag(minute).over(user_window) != minute
    team_changed = F.max(struct("last", team)).over(preceding_window)["team"] != team
    per_team = (
        per_minute.withColumn("switched", is_new_minute & team_changed)
        .groupBy("user_name", team)
        .agg(
            F.sum("posts").alias("posts"),
            (F.sum("arrivals") + count_if("switched")).alias("arrivals"),
        )
    )
    return per_team.groupBy("user_name").agg(
        F.sum("posts").alias("mentions"),
        F.count("*").alias("teams"),
        min_by("team", struct(-col("posts"), "team")).alias("favourite"),
        (F.max("posts") / F.sum("posts")).alias("loyalty"),
        F.sum("arrivals").alias("switches"),
    )


def retention(mentions: DataFrame) -> DataFrame:
    """Compute daily user retention, with cohorts defined by team and day of first mention."""
    fan_window = Window.partitionBy("team", "user_name")
    cohort_window = Window.partitionBy("team", "first_day")
    return (
        with_post_time(filter_known_users(mentions))
        .select("team", "user_name", utc_day("posted_at").alias("day"))
        .distinct()
        .withColumn("first_day", F.min("day").over(fan_window))
        .groupBy("team", "first_day", datediff("day", "first_day").alias("days_after"))
        .agg(F.count("*").alias("users"))
        .withColumn("retained", col("users") / F.max("users").over(cohort_window))
    )


def rank_without_floods(mentions: DataFrame, hourly_limit: int = 10) -> DataFrame:
    """Rank teams, excluding posts that take their user over ``hourly_limit`` in a rolling hour."""
    micros = col("micros")
    user_window = Window.partitionBy("user_name").orderBy(micros)
    over_limit = micros.isNull() | (
        lag(micros, hourly_limit).over(user_window) > micros - HOUR
    )
    any_tie_over_limit = bool_or("over_limit").over(
        Window.partitionBy("user_name", micros)
    )
    excluded_count = F.sum(when(col("floods"), col("posts")).otherwise(0))
    adjusted = (
        _minute_boundary_posts(mentions, hourly_limit + 1)
        .withColumn("over_limit", over_limit)
        .withColumn("floods", col("user_name").isNotNull() & any_tie_over_limit)
        .groupBy("team")
        .agg(
            (F.sum("posts") - excluded_count).alias("mentions"),
            excluded_count.alias("flooded"),
        )
    )
    return with_rank(adjusted, [desc("mentions"), "team"])


def _minute_boundary_posts(mentions: DataFrame, count: int) -> DataFrame:
    """Keep each user's first and last ``count`` posts per minute as separate rows with ``micros``.

    Posts in between always exceed the rate limit, and anonymous posts never do. Neither affects
    the result for other posts, so they are aggregated into team counts with a null ``micros``.
    This partitions a high-volume user by minute and bounds the number of rows for each minute.
    """
    row_num = col("place")
    minute_window = Window.partitionBy("user_name", "minute").orderBy("micros")
    full_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_boundary = (row_num <= count) | (row_num > col("size") - count)
    keep_detail = col("user_name").isNotNull() & is_boundary
    return (
        with_post_time(mentions)
        .select(
            user_name_or_null("user_name").alias("user_name"),
            period_number("posted_at", MINUTE).alias("minute"),
            unix_micros("posted_at").alias("micros"),
            "team",
        )
        .withColumn("place", row_number().over(minute_window))
        .withColumn("size", F.count("*").over(full_window))
        .withColumns(
            {name: when(keep_detail, col(name)) for name in ("place", "micros")}
        )
        .groupBy("user_name", "minute", "place", "micros", "team")
        .agg(F.count("*").alias("posts"))
    )


def audience_overlap(mentions: DataFrame) -> DataFrame:
    """Return audience sizes and Jaccard overlap for each pair of teams with users in common."""
    user_teams = filter_known_users(mentions).select("user_name", "team").distinct()
    team_sets = user_teams.groupBy("user_name").agg(collect_list("team").alias("teams"))
    return _team_overlaps(team_sets).toDF(
        "team_a", "team_b", "users_a", "users_b", "shared_users", "overlap"
    )


def co_mentions(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the post count and Jaccard overlap for each pair of teams tagged together."""
    return _team_overlaps(with_tagged_teams(posts, teams)).select(
        "team_a", "team_b", col("shared").alias("posts"), "overlap"
    )


def _team_overlaps(team_sets: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and Jaccard overlap for team pairs in the ``teams`` arrays.

    This avoids a self-join on posts or users. Identical sets are counted first, then each distinct
    set is partially aggregated into a co-occurrence matrix within its task, so only the matrices
    are shuffled. The diagonal provides each team's total.
    """
    pair_counts = (
        team_sets.groupBy(sort_array(array_distinct("teams")).alias("teams"))
        .count()
        .select("*", posexplode("teams").alias("position", "team_a"))
        .withColumn(
            "team_b", explode(F.slice("teams", col("position") + 1, size("teams")))
        )
        .groupBy("team_a", "team_b")
        .agg(F.sum("count").alias("shared"))
    )
    with_sizes = pair_counts.select(
        "team_a",
        "team_b",
        F.max("shared").over(Window.partitionBy("team_a")).alias("size_a"),
        F.max("shared").over(Window.partitionBy("team_b")).alias("size_b"),
        "shared",
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return with_sizes.filter("team_a < team_b").withColumn(
        "overlap", col("shared") / union_size
    )
