"""Batch plans over the ``posts`` table: rankings, audiences, text analysis and hashtags."""

from pyspark.sql import DataFrame, SparkSession

from fantally.operators import (
    audiences,
    hashtags,
    rankings,
    reports,
    terms,
    timeline,
    wording,
)
from fantally.operators.teams import extract_team_mentions
from fantally.sources.outputs import resolve_output_path, publish, publish_report
from fantally.sources.tables import read_table, read_tables
from fantally.streaming.saved_counts import SavedCounts


def _read_posts_and_teams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "posts", "teams")


def post_first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that tag a team, with the first team hashtag, the matched team and a country."""
    return extract_team_mentions(*_read_posts_and_teams(spark, data_dir)).select(
        "file_id",
        "id",
        "time_text",
        "user_name",
        "text",
        "matched_hashtag",
        "team",
        "country",
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.count_mentions(post_first_mention(spark, data_dir))


def mention_ranking_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ranking by team and country, rebuilt from all posts."""
    ranking = rankings.rank_counts(_counts(spark, data_dir))
    return publish(ranking, resolve_output_path(spark, output_dir, "mention_ranking"))


def mention_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ranking by team and country as a fixed-width text report."""
    report = reports.format_mention_table(
        rankings.rank_counts(_counts(spark, data_dir))
    )
    return publish_report(
        report, resolve_output_path(spark, output_dir, "mention_report")
    )


def mention_state_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Idempotently merge the posts into the running counts and save the result.

    The posts form one batch, whose ID is ``batch`` or, by default, the next available ID.
    If ``output_dir`` has no saved counts, they are initialized from the ``mention_state`` table.
    """
    state_store = SavedCounts(
        spark, resolve_output_path(spark, output_dir, "mention_state")
    )
    initial_counts = read_table(spark, data_dir, "mention_state", missing_ok=True)
    return state_store.add(post_first_mention(spark, data_dir), batch, initial_counts)


def mention_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank changes by team and country after merging the posts into the saved counts."""
    saved_counts = read_table(spark, data_dir, "mention_state", missing_ok=True)
    return rankings.rank_movement(
        rankings.merge_counts(saved_counts, _counts(spark, data_dir))
    )


def mention_all_tags_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mentions by team and country, counting each post for every team it tags."""
    return rankings.rank_counts(
        rankings.count_all_team_mentions(*_read_posts_and_teams(spark, data_dir))
    )


def mention_country_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions by team and country, using the team's home country when it is missing."""
    return rankings.count_with_home_country(*_read_posts_and_teams(spark, data_dir))


def country_validated_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by mentions after validating them against the codes in ``teams``."""
    return rankings.rank_validated_countries(*_read_posts_and_teams(spark, data_dir))


def country_top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most mentioned teams per country."""
    return rankings.top_teams_per_country(_counts(spark, data_dir))


def mention_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and accounts by team and country, with subtotals and a grand total."""
    return rankings.subtotals(post_first_mention(spark, data_dir))


def team_daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's daily mentions, share, rank and previous-day rank."""
    return timeline.compute_daily_standings(post_first_mention(spark, data_dir))


def team_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a team has at least ten mentions and three times its prior 24-hour mean."""
    return timeline.detect_spikes(post_first_mention(spark, data_dir))


def mention_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative ranking as of the end of each day, based on file arrival time."""
    files = read_table(spark, data_dir, "feed_files")
    return timeline.compute_ranking_history(post_first_mention(spark, data_dir), files)


def team_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts per team by mention count."""
    return audiences.top_users_per_team(post_first_mention(spark, data_dir))


def user_team_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's favourite team, its share, and how often the account switches teams."""
    return audiences.loyalty(post_first_mention(spark, data_dir))


def team_fan_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cohort retention: how many of a team's new fans mention it on later days."""
    return audiences.retention(post_first_mention(spark, data_dir))


def flood_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams, excluding posts over a rate limit of ten per account per hour."""
    return audiences.rank_without_floods(post_first_mention(spark, data_dir))


def team_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts shared by each pair of teams."""
    return audiences.audience_overlap(post_first_mention(spark, data_dir))


def team_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that tag both teams, for each pair of teams."""
    return audiences.co_mentions(*_read_posts_and_teams(spark, data_dir))


def team_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in the posts about each team."""
    return wording.top_words_per_team(post_first_mention(spark, data_dir))


def team_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words at least twice as common in a team's posts as across all teams."""
    return wording.find_distinctive_words(post_first_mention(spark, data_dir))


def templated_post_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect templated text that five or more accounts post about three or more teams."""
    return wording.detect_campaigns(post_first_mention(spark, data_dir))


def template_tone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts matching a known template, per team and tone (praise, criticism or neutral)."""
    return wording.count_template_tones(
        *read_tables(spark, data_dir, "posts", "post_templates", "teams")
    )


def watch_term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that contain each watch term as a whole word."""
    return terms.count_watch_terms(
        *read_tables(spark, data_dir, "posts", "watch_terms", "teams")
    )


def untagged_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts that name a team without tagging it, which hashtag counts miss."""
    return terms.count_untagged_names(*_read_posts_and_teams(spark, data_dir))


def hashtag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hashtags by post count, with their account count and most common spelling."""
    return hashtags.rank_hashtags(*_read_posts_and_teams(spark, data_dir))


def hashtag_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate aliases for ``teams``: hashtags with at least 80% of posts about one team."""
    posts, teams = _read_posts_and_teams(spark, data_dir)
    return hashtags.alias_candidates(extract_team_mentions(posts, teams), teams)


def hashtag_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team tags that exact matching misses because they adjoin a word or have a suffix."""
    return hashtags.near_misses(*_read_posts_and_teams(spark, data_dir))


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into connected components, which isolates off-topic clusters."""
    return hashtags.cluster_hashtags(read_table(spark, data_dir, "posts"))


def hashtag_nearest_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's nearest team by shortest path in the hashtag co-occurrence graph."""
    return hashtags.nearest_teams(*_read_posts_and_teams(spark, data_dir))
