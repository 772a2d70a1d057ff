"""Mention counts and rankings by team and country.

*Mentions* are the rows returned by ``teams.extract_team_mentions``; *counts* have the columns
``(team, country, mentions)``. Country is free text, so counts may have high cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    lit,
    posexplode,
    size,
    trim,
    when,
    zeroifnull,
)

from fantally.functions.posts import UNKNOWN, country_or_default, user_name_or_null
from fantally.functions.text import ascii_upper
from fantally.operators.ordering import top, with_rank
from fantally.operators.teams import with_first_team, with_tagged_teams

COUNTS_SCHEMA = "team string, country string, mentions bigint"
INVALID_COUNTRY = "??"


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Count mentions by team and country. Supports streaming input."""
    return mentions.groupBy("team", "country").agg(count("*").alias("mentions"))


def rank_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rank counts within each group of ``keys`` by mentions descending, then team and country."""
    return with_rank(counts, [desc("mentions"), "team", "country"], keys)


def merge_counts(state: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new counts to the saved state, returning ``(team, country, prior, delta, mentions)``.

    A union and one aggregation replace an outer join and also merge null and duplicate keys,
    leaving one row per key.
    """
    combined = state.select(
        "team", "country", col("mentions").alias("prior")
    ).unionByName(
        new_counts.select("team", "country", col("mentions").alias("delta")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy("team", country_or_default("country").alias("country"))
        .agg(F.sum("prior").alias("prior"), F.sum("delta").alias("delta"))
        .fillna(0, ["prior", "delta"])
        .withColumn("mentions", col("prior") + col("delta"))
    )


def rank_movement(merged: DataFrame) -> DataFrame:
    """Rank counts before and after a merge. ``prior_rank`` is null without prior mentions."""
    prior_rank = when(col("prior") > 0, col("rank"))
    before = with_rank(merged, [desc("prior"), "team", "country"])
    after = rank_counts(
        before.withColumn("prior_rank", prior_rank).drop("rank", "prior")
    )
    return after.withColumn("places_gained", col("prior_rank") - col("rank"))


def explode_team_mentions(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per post and distinct tagged team. Supports streaming input.

    Adds ``mention_no`` (1-based, in order of appearance), ``team``, ``team_code`` and
    ``hashtags``, the number of hashtags for that team in the post.
    """
    exploded_teams = posexplode(array_distinct("teams")).alias("mention_no", "team")
    return (
        with_tagged_teams(posts, teams)
        .select("*", exploded_teams)
        .withColumns(
            {
                "mention_no": col("mention_no") + 1,
                "team_code": get(
                    "team_codes", array_position("teams", col("team")) - 1
                ),
                "hashtags": size("teams") - size(array_remove("teams", col("team"))),
                "country": country_or_default("country"),
            }
        )
        .drop("teams", "team_codes")
    )


def count_all_team_mentions(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Count ``mentions`` and ``hashtags`` by team and country, including every team a post tags."""
    return (
        explode_team_mentions(posts, teams)
        .groupBy("team", "country")
        .agg(count("*").alias("mentions"), F.sum("hashtags").alias("hashtags"))
    )


def count_with_home_country(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Count mentions, imputing missing countries from the team code (counted in ``filled_in``)."""
    return (
        with_first_team(posts, teams)
        .withColumn("missing", country_or_default("country", "") == "")
        .groupBy(
            "team", country_or_default("country", col("team_code")).alias("country")
        )
        .agg(count("*").alias("mentions"), count_if("missing").alias("filled_in"))
    )


def rank_validated_countries(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Normalize and rank countries, grouping values that match no team code under ``??``."""
    by_spelling = with_first_team(posts, teams).groupBy(
        "team", col("country").alias("spelling")
    )
    normalized = country_or_default(ascii_upper(trim("spelling")))
    validated = coalesce(
        "code", when(normalized == UNKNOWN, UNKNOWN), lit(INVALID_COUNTRY)
    )
    countries = (
        by_spelling.count()
        .join(teams.select("code").distinct(), normalized == col("code"), "left")
        .groupBy(validated.alias("country"))
        .agg(
            F.sum("count").alias("mentions"),
            count_distinct("team").alias("teams"),
            count_distinct("spelling").alias("spellings"),
        )
    )
    return with_rank(countries, [desc("mentions"), "country"])


def top_teams_per_country(counts: DataFrame, n: int = 3) -> DataFrame:
    """Return each country's ``n`` most mentioned teams, with their ``share`` of its mentions."""
    share = col("mentions") / F.sum("mentions").over(Window.partitionBy("country"))
    return top(
        counts.withColumn("share", share), n, [desc("mentions"), "team"], ["country"]
    )


def subtotals(mentions: DataFrame) -> DataFrame:
    """Count mentions and exact distinct users by (team, country), team, country and overall."""
    per_user = mentions.groupBy(
        "team", "country", user_name_or_null("user_name").alias("account")
    ).count()
    measures = [
        zeroifnull(F.sum("count")).alias("mentions"),
        count_distinct("account").alias("users"),
    ]
    level = (
        when(grouping("team") == 1, "country")
        .when(grouping("country") == 1, "team")
        .otherwise("team_country")
    )
    grouping_sets = [["team", "country"], ["team"], ["country"]]
    group_totals = per_user.groupingSets(grouping_sets, "team", "country").agg(
        level.alias("level"), *measures
    )
    # An empty grouping set returns no row for empty input; a global aggregate always returns one.
    grand_total = per_user.agg(lit("total").alias("level"), *measures)
    return group_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", "team", "country", "mentions", "users"
    )
